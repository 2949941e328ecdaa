"""hintlab: Spark analytics over online-homework attempt logs.

The library answers one research question at cluster scale: do students who
get a hint reach a correct answer sooner, or in fewer tries, than students who
do not?  It also groups evaluated answers into clusters by which parts of the
solution they got right, and offers data-quality, activity, streaming and
modelling jobs over the same log.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so a whole course is analysed in one distributed plan.
"""

__version__ = "0.1.0"
