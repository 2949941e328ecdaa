"""Models recover what made-up data were drawn from, and predict students they have not seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hintlab.operators import knowledge, matching, outcomes
from hintlab.operators.covariates import COVARIATES, episodes_at
from hintlab.plans import models
from hintlab.sources.tables import read_table


def test_expected_states_equal_those_of_all_paths():
    import pyarrow as pa

    chances = np.array([[0.3, 0.2, 0.25, 0.1], [0.6, 0.05, 0.1, 0.3], [0.5, 0.5, 0.2, 0.2]])
    texts = ["0110", "1", "00101"]
    tries = knowledge.trace(pa.array(texts), chances)
    at = 0
    for k, text in enumerate(texts):
        prior, learn, guess, slip = chances[k]
        weights = []
        for start in range(len(text) + 1):  # the first try at which the student knows the part
            p = prior if start == 0 else (1 - prior) * (1 - learn) ** (start - 1) * (learn if start < len(text) else 1)
            for step, x in enumerate(text):
                p *= (guess, 1 - slip)[step >= start] if x == "1" else (1 - guess, slip)[step >= start]
            weights.append(p)
        total = sum(weights)
        assert tries.likelihood[k] == pytest.approx(np.log(total))
        assert tries.known[at : at + len(text)] == pytest.approx(np.cumsum(weights[:-1]) / total)
        at += len(text)


def test_fit_recovers_known_chances(spark):
    rnd = np.random.default_rng(7)
    true = np.array([[0.2, 0.3, 0.15, 0.05], [0.5, 0.1, 0.25, 0.15]])
    rows: dict = {}
    for part, (prior, learn, guess, slip) in enumerate(true):
        known = rnd.random(20_000) < prior
        text = np.full(20_000, "", object)
        for _ in range(8):
            text += np.where(rnd.random(20_000) < np.where(known, 1 - slip, guess), "1", "0").astype(object)
            known |= rnd.random(20_000) < learn
        for x in text:
            rows[part, x] = rows.get((part, x), 0) + 1
    patterns = spark.createDataFrame([(*k, n) for k, n in rows.items()], "part_no int, outcomes string, students long").cache()
    found = list(knowledge.fitting_rounds(patterns, 2))
    likelihood = [x for _, x in found]
    assert all(b >= a - 1e-6 for a, b in zip(likelihood, likelihood[1:]))
    assert np.abs(found[-1][0] - true).max() < 0.04


def test_traced_knowledge_beats_a_constant_rate(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.01", "practice_log")
    held_out = F.crc32("student_id") % 4 == 0
    chances = knowledge.knowledge_tracing(log.where(~held_out)).cache()
    assert chances.where("prior BETWEEN 0 AND 1 AND guess < 0.5 AND slip < 0.5").count() == chances.count() > 0
    traced = knowledge.knowledge_now(log.where(held_out), chances).agg(F.sum("log_likelihood")).first()[0]
    right = F.length(F.translate("outcomes", "0", ""))
    rates = knowledge.outcome_sequences(log.where(~held_out)).groupBy("week", "problem", "part").agg(
        ((F.sum(right) + 1) / (F.sum(F.length("outcomes")) + 2)).alias("rate")
    )
    rows = knowledge.outcome_sequences(log.where(held_out)).join(rates, ["week", "problem", "part"])
    constant = rows.agg(F.sum(right * F.log("rate") + (F.length("outcomes") - right) * F.log(1 - F.col("rate")))).first()[0]
    assert traced > constant


def closest_pairs_first(score, treated, caliper):
    left, found = sorted(range(len(score)), key=lambda k: (score[k], k)), set()
    while True:
        gaps = [(score[b] - score[a], -k) for k, (a, b) in enumerate(zip(left, left[1:])) if treated[a] != treated[b]]
        if not gaps or min(gaps)[0] > caliper:
            return found
        k = -min(gaps)[1]
        found.add(tuple(sorted(left[k : k + 2], key=lambda x: not treated[x])))
        del left[k : k + 2]


@pytest.mark.parametrize("caliper", [0.002, 0.05, 9.0])
def test_ranges_match_as_one_sequence_would(spark, caliper):
    rnd = np.random.default_rng(5)
    score, treated = rnd.normal(size=1500), rnd.random(1500) < 0.3
    score[:200] = np.round(score[:200], 1)  # ties
    rows = spark.createDataFrame([(k, float(x), bool(t)) for k, (x, t) in enumerate(zip(score, treated))], "id long, score double, treated boolean")
    want = closest_pairs_first(score.tolist(), treated, caliper)
    for size in (10_000, 100):
        got = [tuple(r) for r in matching.match_pairs(rows, caliper, size).collect()]
        assert len(got) == len(want) and set(got) == want


def test_matched_episodes_are_alike(spark, data_root):
    for table in ("practice_log", "attempt_log"):
        rows = models.hint_propensity_matching(spark, f"{data_root}/sf0.1", table).collect()
        covariates = [r for r in rows if r.kind == "covariate"]
        assert len(covariates) == len(COVARIATES) - 1 and {r.measure for r in rows if r.kind == "outcome"} == {"solved", "further_tries"}
        assert all(0 < r.pairs <= min(r.hinted_episodes, r.unhinted_episodes) for r in rows)
        chance = 4 * (2 / covariates[0].pairs) ** 0.5  # four standard errors of a difference between equals
        assert all(abs(r.matched_apart or 0) < max(chance, abs(r.apart) / 4) for r in covariates)


def test_later_events_change_no_prediction(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "practice_log").where("ts IS NOT NULL")
    first = log.groupBy("student_id").agg(F.min("ts").alias("start"))
    early = log.join(first, "student_id").where("ts <= start + INTERVAL 600 SECONDS").select(log.columns)

    def known(rows):
        found = episodes_at(rows, F.expr("first_ts + INTERVAL 600 SECONDS"), F.lit(True)).join(first, "student_id")
        return {tuple(r) for r in found.select("week", "problem", "part", "student_id", "tries", "hints", "minutes", "student_right").collect()}

    only_early = known(early)
    assert only_early and only_early <= known(log)


def test_predictions_hold_for_unseen_students(spark, data_root):
    found = models.solve_outcome_model(spark, f"{data_root}/sf0.1", "practice_log").cache()
    rows = found.where("held_out").toPandas()
    p, y = rows.chance.to_numpy(), rows.solved.to_numpy().astype(float)
    base = found.where("NOT held_out").agg(F.avg(F.col("solved").cast("double"))).first()[0]
    assert -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)) < -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    bins = outcomes.calibration(found).where("episodes >= 200").collect()
    assert bins and all(abs(r.predicted - r.solved) < 0.1 for r in bins)


def test_empty_logs(spark, small_dir):
    log = read_table(spark, small_dir, "practice_log").limit(0)
    assert knowledge.knowledge_tracing(log).count() == outcomes.solve_outcomes(log).count() == matching.hint_propensity_matching(log).count() == 0
