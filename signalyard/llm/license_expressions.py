"""Parse licence expressions with AND, OR, WITH and parentheses, and score their risk."""

import re
from collections.abc import Iterator

UNKNOWN_RISK = 1.0
WEAK_COPYLEFT_RISK = 0.5

# Licence families by restrictiveness, from 0 (unrestricted) to 1 (reuse not permitted).
_FAMILIES_BY_RISK = {
    0.0: ("cc0", "unlicense", "0bsd"),
    0.2: ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    WEAK_COPYLEFT_RISK: ("lgpl", "mpl", "epl", "cddl"),
    0.7: ("gpl", "gfdl", "eupl", "cc-by-sa"),
    0.8: ("agpl", "sspl"),
    0.9: ("cc-by-nc", "cc-by-nd"),
    1.0: ("proprietary",),
}
RISK_BY_FAMILY = {
    family: risk for risk, families in _FAMILIES_BY_RISK.items() for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RISK_BY_FAMILY, key=len, reverse=True))})(?:[-+.]|v?[0-9]|$)"
)


def family(identifier: str) -> str:
    """Return a lowercase identifier's family, such as ``gpl`` for ``gpl-2.0+``, or ``unknown``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else "unknown"


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix tokens using the shunting-yard algorithm.

    Raises ``ValueError`` unless operands and operators alternate, parentheses are balanced and WITH
    joins one licence to one exception. Parsing is case-insensitive and allows any nesting depth.
    """
    output = []
    stack = []
    expects_operand = True
    previous = ""
    for token in ["(", *_TOKEN_PATTERN.findall(expression.lower()), ")"]:
        follows_operand = token == ")" or token in _PRECEDENCE
        is_compound_with = (previous, token) in ((")", "with"), ("with", "("))
        is_chained_with = token == "with" and stack[-1:] == ["with"]
        if (
            follows_operand == expects_operand
            or is_compound_with
            or is_chained_with
            or (previous and not stack)
        ):
            raise ValueError(f"unexpected {token!r} in a licence expression")
        if follows_operand:
            while _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE.get(token, 1):
                output.append(stack.pop())
        if token == ")":
            stack.pop()
        expects_operand = token == "(" or token in _PRECEDENCE
        previous = token
        if expects_operand:
            stack.append(token)
        elif token != ")":
            output.append(token)
    if stack:
        raise ValueError("unclosed bracket in a licence expression")
    return output


def extract_license_ids(postfix: list[str]) -> Iterator[str]:
    """Yield the licence identifiers in a postfix expression, skipping WITH exceptions."""
    for token, next_token in zip(postfix, [*postfix[1:], ""]):
        if token not in _PRECEDENCE and next_token != "with":
            yield token


def evaluate_risk(postfix: list[str]) -> float:
    """Return the risk of a postfix expression, taking the least restrictive option of each OR.

    A WITH exception stops copyleft from extending to other works, so it lowers GPL-level risk to
    weak copyleft.
    """
    risks = []
    for token in postfix:
        if token not in _PRECEDENCE:
            risks.append(RISK_BY_FAMILY.get(family(token), UNKNOWN_RISK))
            continue
        right, left = risks.pop(), risks.pop()
        if token == "with":
            risks.append(WEAK_COPYLEFT_RISK if left == RISK_BY_FAMILY["gpl"] else left)
        else:
            risks.append(min(left, right) if token == "or" else max(left, right))
    return risks[0]
