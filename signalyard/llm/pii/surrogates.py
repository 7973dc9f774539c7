"""Generate keyed surrogates that preserve an entity's kind, script, gender and format."""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.pii.detection import NUMERIC_KINDS
from signalyard.llm.pii.lexicon import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    STREET_PARTICLES,
    STREET_WORDS,
)

# Each pattern captures a prefix, the body to randomize, and a suffix.
_LAYOUT_PATTERNS = {
    "email": r"()([^@]*)(@.*)",
    "name": rf"()(..+?)({GENDERED_ENDINGS.replace(' ', '|')}|)\z",
    "iban": r"(..)..(.*)()",
    "card": r"(.)(.*).()",
    "phone": r"(.)(.*)()",
    "ipv6": r"([^:]*)(.*)()",
}
_DEFAULT_LAYOUT_PATTERN = r"(?s)()(.*)()"
_HEXADECIMAL = r"\A[\p{XDigit}:-]+\z"
_STREET_WORD = (
    r"(?i)\b(?:{english})\z|(?:{german})(?= \d+\z)|\b(?:{french}|{spanish}) (?:(?:{particles}) )?"
).format(particles=STREET_PARTICLES, **STREET_WORDS)
# In a ten-digit phone number, the exchange code after the area code cannot start with 0 or 1.
_INVALID_PHONE_EXCHANGE = r"(?<=\A\d{3})[01](?=\d{6}\z)"


def keyed_seed(secret: str, *parts: Column) -> Column:
    """Return a keyed hash of ``parts`` that cannot be computed or reversed without the secret."""
    inner_key, outer_key = (
        hmac.digest(secret.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    return F.sha2(
        F.concat(
            F.lit(outer_key), F.sha2(F.concat_ws("\n", F.lit(inner_key), *parts), 256)
        ),
        256,
    )


def given_name_surrogate(name: Column, secret: str) -> Column:
    """Map a given name to the next one of the same script and gender in a keyed cyclic order.

    The mapping is one-to-one, and no name maps to itself.
    """
    key, pairs = secret.encode(), []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.map_from_arrays(*(F.lit(list(items)) for items in zip(*pairs)))[name]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_random_int(
    upper_bound: Column | int, seed: Column, index: Column
) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(upper_bound)).cast("int")


def _match_case(template: Column, text: Column) -> Column:
    def copy_case(template_char: Column, char: Column) -> Column:
        return F.when(template_char.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    return F.array_join(
        F.zip_with(_split_characters(template), _split_characters(text), copy_case), ""
    )


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a random one of the same character class and case."""

    def randomize_char(char: Column, index: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return F.substr(
                F.lit(alphabet),
                _seeded_random_int(len(alphabet), seed, index) + 1,
                F.lit(1),
            )

        replacement = F.when(char.rlike("(?i)[a-f]") & is_hex, sample_from("abcdef"))
        for char_class, alphabet in ALPHABETS.items():
            replacement = replacement.when(
                char.rlike(f"(?iu){char_class}"), sample_from(alphabet)
            )
        return replacement.otherwise(char)

    return _match_case(
        text, F.array_join(F.transform(_split_characters(text), randomize_char), "")
    )


def _ip_surrogate(entity: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as the entity.

    Falls back to IPv6 once those addresses are exhausted (nonzero ``extra_length``).
    """
    if extra_length:
        hextets = (F.substring(seed, start, 4) for start in (1, 5, 9, 13))
        return F.concat_ws(":", F.lit("2001:db8:"), *hextets)

    def randomize_octet(octet: Column, index: Column) -> Column:
        min_value, range_size = (
            F.lit(by_width)[F.length(octet) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_random_int(range_size, seed, index)).cast("string")

    return F.array_join(F.transform(F.split(entity, r"\."), randomize_octet), ".")


def _with_luhn_digit(digits: Column) -> Column:
    candidates = F.transform(
        F.lit(list("0123456789")), lambda check_digit: F.concat(digits, check_digit)
    )
    return F.filter(candidates, lambda number: F.call_function("luhn_check", number))[0]


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _domain_surrogate(at_domain: Column, secret: str) -> Column:
    """Generate a surrogate shared by all addresses at a domain, preserving the top-level domain."""
    name, tld = (F.regexp_extract(at_domain, r"(.*)(\..*)", group) for group in (1, 2))
    return F.concat(
        _randomize_characters(name, keyed_seed(secret, at_domain), F.lit(False)), tld
    )


def _street_surrogate(entity: Column, randomized: Column) -> Column:
    """Restore the street type in a randomized address and replace a house number's leading zero."""
    street_type_regex = F.lit(_STREET_WORD)
    address = F.overlay(
        randomized,
        F.regexp_substr(entity, street_type_regex),
        F.regexp_instr(entity, street_type_regex),
    )
    return F.regexp_replace(address, r"(?<!\d)0", "1")


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, secret: str, extra_length: int
) -> Column:
    """Generate a deterministic surrogate from ``seed``, lengthened by ``extra_length`` characters.

    Card numbers and IBANs get valid check digits, and phone numbers get a valid exchange code.
    """
    layout = F.coalesce(
        *(F.when(kind == k, pattern) for k, pattern in _LAYOUT_PATTERNS.items()),
        F.lit(_DEFAULT_LAYOUT_PATTERN),
    )
    prefix, body, suffix = (
        F.regexp_extract_all(entity, layout, group)[0] for group in (1, 2, 3)
    )
    padding = F.repeat(F.regexp_extract(body, r"[\p{L}\p{N}]", 0), extra_length)
    is_hex = kind.isin("secret", "ipv6", "mac") & entity.rlike(_HEXADECIMAL)

    def assemble_surrogate(randomized: Column) -> Column:
        full_value = F.concat(prefix, randomized, suffix)
        return (
            F.when(
                kind == "email", F.concat(randomized, _domain_surrogate(suffix, secret))
            )
            .when(kind == "card", _with_luhn_digit(full_value))
            .when(kind == "iban", _build_iban(prefix, randomized))
            .when(
                kind == "phone",
                F.regexp_replace(full_value, _INVALID_PHONE_EXCHANGE, "7"),
            )
            .when(kind == "street", _street_surrogate(entity, randomized))
            .otherwise(full_value)
        )

    # Wrap the randomized body in a single-element array so it is evaluated once, not per reference.
    assembled = F.transform(
        F.array(_randomize_characters(F.concat(body, padding), seed, is_hex)),
        assemble_surrogate,
    )
    return F.when(kind == "ipv4", _ip_surrogate(entity, seed, extra_length)).otherwise(
        assembled[0]
    )


def format_surrogate(kind: Column, raw_value: Column, surrogate: Column) -> Column:
    """Apply the original mention's formatting and case to a surrogate."""
    separators = F.split(raw_value, r"[A-Z\d]")
    interleaved = F.zip_with(
        separators,
        _split_characters(surrogate),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    formatted = F.when(kind.isin(*NUMERIC_KINDS), F.array_join(interleaved, ""))
    return formatted.otherwise(_match_case(raw_value, surrogate))
