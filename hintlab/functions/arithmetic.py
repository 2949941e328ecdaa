"""Values of typed arithmetic, such as ``0.5 × (1 − ½)``."""

from __future__ import annotations

import re
import sys
from decimal import Context, Decimal, DivisionByZero, InvalidOperation, Overflow

#: Full-width characters and the signs that word processors put in.
SIGNS = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)} | {ord(a): b for a, b in zip("−×÷½", ["-", "*", "/", "(1/2)"])}
TOKEN = re.compile(r"\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+|[-+*/()])\s*")
#: What binds closer is worked out first; ``~`` turns a value's sign.
BINDING = {"(": 0, "+": 1, "-": 1, "*": 2, "/": 2, "~": 3}
EXACT = Context(prec=60, traps=[DivisionByZero, InvalidOperation, Overflow])
LARGEST = Decimal(sys.float_info.max)
#: A sum this much smaller than its parts is what rounding leaves of 0.
ROUNDING = Decimal("1e-50")


def apply(operator: str, values: list[Decimal]) -> None:
    """Replaces the last values by the operator's result."""
    b = values.pop()
    if operator == "~":
        values.append(b.copy_negate())
        return
    a = values.pop()
    if operator == "*":
        result = EXACT.multiply(a, b)
    elif operator == "/":
        result = EXACT.divide(a, b)
    else:
        result = EXACT.add(a, b) if operator == "+" else EXACT.subtract(a, b)
        if abs(result) <= EXACT.multiply(max(abs(a), abs(b)), ROUNDING):
            result = Decimal(0)
    if abs(result) > LARGEST:
        raise OverflowError
    values.append(result)


def evaluate(text: str | None) -> Decimal | None:
    """The value to 60 digits, or None if the text can't be read or its value is not finite.

    Numbers, ``+ - * /``, round brackets and one sign before a number or bracket are read.
    Blanks only end a number. Time grows with the text's length, however deep its brackets.
    """
    text = (text or "").translate(SIGNS)
    values: list[Decimal] = []
    waiting: list[str] = []
    value_due, signed, at = True, False, 0
    try:
        while at < len(text):
            found = TOKEN.match(text, at)
            if not found:
                return None
            token, at = found[1], found.end()
            if value_due and token in "+-":
                if signed:
                    return None
                signed = True
                waiting += "~" if token == "-" else ""
            elif value_due != (token == "(" or token[-1].isdecimal()):
                return None
            elif token == "(":
                waiting.append(token)
                signed = False
            elif value_due:
                values.append(EXACT.create_decimal(token))
                if values[-1] > LARGEST:
                    return None
                value_due = signed = False
            else:
                binding = BINDING.get(token, 1)  # a closing bracket ends sums as well
                while waiting and BINDING[waiting[-1]] >= binding:
                    apply(waiting.pop(), values)
                if token != ")":
                    waiting.append(token)
                    value_due = True
                elif not waiting or waiting.pop() != "(":
                    return None
        if value_due or "(" in waiting:
            return None
        while waiting:
            apply(waiting.pop(), values)
    except ArithmeticError:
        return None
    return values[0]
