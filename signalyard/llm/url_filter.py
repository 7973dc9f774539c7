"""Allow or block pages by their URL.

All rules are converted to glob patterns over a canonical URL and compiled into a single automaton.
Its size depends only on the rules, and no shuffle is needed.
"""

import glob
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.globs import GlobAutomaton
from signalyard.llm.rows import with_struct_fields
from signalyard.llm.words import iter_utf8_texts

Verdict = Literal["allow", "block"]

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_RULE_LINE = re.compile(r"(allow|block)\s+([^\s/]+)(\S*)")

# This character cannot occur in a host, path or query, so wildcards never match across them.
_PART_SEPARATOR = "#"


@dataclass(frozen=True)
class SiteRule:
    """Matches a lowercase host and its subdomains when the URL path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    def patterns(self) -> list[str]:
        """Return this rule's glob patterns over canonical URLs."""
        host = glob.escape(self.host)
        path = glob.escape(self.path)
        return [
            _PART_SEPARATOR.join([name, f"{path}*", "*"])
            for name in (host, f"*.{host}")
        ]

    def outcome(self) -> dict:
        """Return the output column values for a URL classified by this rule."""
        return {"rule": self.host + self.path, "verdict": self.verdict}


@dataclass(frozen=True)
class WildcardRule:
    """Matches when host, path and query all match their globs (``*``, ``?`` and ``[sets]``)."""

    verdict: Verdict
    host: str = "*"
    path: str = "*"
    query: str = "*"

    def patterns(self) -> list[str]:
        """Return this rule's glob patterns over canonical URLs."""
        return [_PART_SEPARATOR.join([self.host, self.path, self.query])]

    def outcome(self) -> dict:
        """Return the output column values for a URL classified by this rule."""
        return {
            "wildcard": " ".join([self.host, self.path, self.query]),
            "verdict": self.verdict,
        }


# Gambling, adult, pharma, advertising and spam hosts, plus paths and queries of non-content pages.
_JUNK_HOSTS = (
    "*casino*",
    "*poker*",
    "*[.-]bets.*",
    "*porn*",
    "*xxx*",
    "adult[.-]*",
    "*.adult[.-]*",
    "*viagra*",
    "*[.-]pills.*",
    "ads[.-]*",
    "*.ads[.-]*",
    "spam[.-]*",
    "*.spam[.-]*",
)
_JUNK_PATHS = (
    "*.exe",
    "*.apk",
    "*.zip",
    "*/wp-admin/*",
    "*/wp-login.php",
    "*/login",
    "*/cart",
)
_JUNK_QUERIES = ("*sessionid=*", "*replytocom=*")

JUNK_RULES = (
    *(WildcardRule("block", host=host) for host in _JUNK_HOSTS),
    *(WildcardRule("block", path=path) for path in _JUNK_PATHS),
    *(WildcardRule("block", query=query) for query in _JUNK_QUERIES),
)


def parse_site_rules(text: str) -> list[SiteRule]:
    """Rules from lines such as ``block example.com/de/``; ``#`` starts a remark."""
    rules = []
    for line in filter(
        None, (line.partition("#")[0].strip() for line in text.splitlines())
    ):
        if not (match := _RULE_LINE.fullmatch(line)):
            raise ValueError(f"not a site rule: {line!r}")
        rules.append(SiteRule(match[1], match[2].encode().lower().decode(), match[3]))
    return rules


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    wildcards: Sequence[WildcardRule] = JUNK_RULES,
    default: Verdict = "allow",
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``wildcard``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. Scheme and fragment are ignored. The longest matching site rule
    takes precedence and is recorded in ``rule``; block rules win ties. Otherwise the first matching
    wildcard rule applies and is recorded in ``wildcard``. If nothing matches, ``default`` applies.

    A null URL, or one without ``://``, has an empty host and path. URLs are not truncated. Rows are
    classified independently, so duplicates are preserved and other columns have no effect.
    """
    longest_first = sorted(
        site_rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    )
    rules = [*longest_first, *wildcards]
    rule_globs = [(pattern, rule) for rule in rules for pattern in rule.patterns()]
    automaton = GlobAutomaton.compile([pattern for pattern, _ in rule_globs])
    schema = pa.struct(
        [(name, pa.string()) for name in ("rule", "verdict", "wildcard")]
    )
    outcomes = pa.array(
        [{"verdict": default}, *(rule.outcome() for _, rule in rule_globs)], schema
    )

    @F.arrow_udf("rule string, verdict string, wildcard string")
    def classify(urls: pa.Array) -> pa.Array:
        texts = [url.decode(errors="replace") for url in iter_utf8_texts(urls)]
        return outcomes.take(automaton.first_matches(texts) + 1)

    url = F.nvl("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(
        parsed, classify(F.concat_ws(_PART_SEPARATOR, "host", "path", query))
    )
