"""Assign a unique surrogate to every entity in a corpus and substitute it into the texts.

Only mentions are shuffled. They are deduplicated by entity before surrogates are generated, so even
an address on a third of all pages becomes a single row. Everything runs as Spark SQL expressions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.pii.detection import (
    parse_mention,
    normalize_entity,
    mention_pattern,
)
from signalyard.llm.pii.surrogates import (
    format_surrogate,
    generate_surrogate,
    given_name_surrogate,
    keyed_seed,
)
from signalyard.llm.rows import document_key, with_struct_fields, join_document_results
from signalyard.operators.joins import lookup_side
from signalyard.operators.projection import evaluate_once
from signalyard.reporting import report
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

# Candidates per entity in each attempt. After the last, the format's value space is assumed to be
# exhausted and surrogates get longer.
_DRAWS_PER_ATTEMPT = (1, 16, 256)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract one row per mention.

    The output columns are ``document`` (the document key), ``place``, ``kind``, ``lead``,
    ``written`` and ``entity``.
    """
    text = F.col("text")
    matches = F.posexplode(F.regexp_extract_all(text, mention_pattern(text), 0))
    keyed_docs = evaluate_once(docs, "text", document=document_key())
    mentions = keyed_docs.select("document", matches.alias("place", "mention"))
    parsed = with_struct_fields(mentions, parse_mention(F.col("mention"))).drop(
        "mention"
    )
    return parsed.withColumn(
        "entity", normalize_entity(F.col("kind"), F.col("written"))
    )


def _select_collision_free_surrogates(
    pending: DataFrame, reserved: DataFrame, secret: str, attempt: int
) -> DataFrame:
    """Select each entity's first available candidate surrogate, excluding ``reserved`` values.

    Collisions between entities are resolved by the lowest ``(draw, kind, entity)``.
    """
    last_index = len(_DRAWS_PER_ATTEMPT) - 1
    kind, entity = F.col("kind"), F.col("entity")
    draw_numbers = F.sequence(
        F.lit(1), F.lit(_DRAWS_PER_ATTEMPT[min(attempt, last_index)])
    )
    candidates = pending.withColumn("draw", F.explode(draw_numbers))
    seed = keyed_seed(secret, kind, entity, F.lit(attempt), F.col("draw"))
    seeded = evaluate_once(candidates, *candidates.columns, seed=seed)
    surrogate = generate_surrogate(
        kind, entity, F.col("seed"), secret, max(attempt - last_index, 0)
    )
    return (
        evaluate_once(seeded, *candidates.columns, surrogate=surrogate)
        .groupBy("surrogate")
        .agg(F.min(F.struct("draw", "kind", "entity")).alias("claim"))
        .join(reserved, "surrogate", "left_anti")
        .groupBy("claim.kind", "claim.entity")
        .agg(F.min_by("surrogate", "claim.draw").alias("surrogate"))
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign one ``surrogate`` to each distinct ``kind`` and ``entity`` in ``mentions``.

    Surrogates are unique and never equal a real entity in the corpus, except for given names,
    which are permuted within their small lists. Entities whose candidates all collide are retried,
    with longer surrogates once their format's value space is exhausted.
    """
    entities = pin(mentions.select("kind", "entity").distinct())
    is_given_name = F.col("kind") == "given_name"
    name_surrogate = given_name_surrogate(F.col("entity"), secret)
    assigned = entities.where(is_given_name).withColumn("surrogate", name_surrogate)
    pending = entities.where(~is_given_name)
    for attempt in count():
        reserved = assigned.select("surrogate").union(entities.select("entity"))
        selected = _select_collision_free_surrogates(pending, reserved, secret, attempt)
        attempt_result, metrics = materialize_with_metrics(
            pending.join(selected, ["kind", "entity"], "left"),
            entities=F.count("*"),
            collisions=F.count_if(F.isnull("surrogate")),
        )
        report("surrogates", attempt=attempt, **metrics)
        assigned = assigned.union(attempt_result.where("surrogate IS NOT NULL"))
        pending = attempt_result.where("surrogate IS NULL").drop("surrogate")
        if not metrics["collisions"]:
            return assigned


def _replace_mentions(found: Column) -> Column:
    text = F.col("text")
    segments = F.split(text, mention_pattern(text))
    interleaved = F.zip_with(
        segments,
        found["replacement"],
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.struct(
        F.when(found.isNull(), text)
        .otherwise(F.array_join(interleaved, ""))
        .alias("text"),
        F.nvl(found["kind"], F.array()).alias("replaced_kinds"),
    )


def replace_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace every entity in the full ``text`` and list their kinds in order in ``replaced_kinds``.

    The kinds are ``email``, ``phone``, ``street``, ``ipv4``, ``ipv6``, ``mac``, ``card``, ``iban``,
    ``ssn``, ``secret``, ``given_name`` and ``name``. All mentions of an entity share one surrogate
    across documents, with each mention's formatting and case preserved. Distinct entities get
    distinct surrogates. The result is deterministic for a given corpus and ``secret``. The original
    values remain in the shared work folder until ``cleanup_work_folders`` is called.

    Texts without entities, including null and empty texts, are unchanged. Every row is returned;
    null ids are allowed, and duplicate rows get identical results.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    mentions = pin(find_mentions(docs))
    surrogates = lookup_side(assign_surrogates(mentions, secret))
    formatted = format_surrogate(F.col("kind"), F.col("written"), F.col("surrogate"))
    entry = F.struct("place", "kind", F.concat("lead", formatted).alias("replacement"))
    replacements = (
        mentions.join(surrogates, ["kind", "entity"])
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(entry)).alias("found"))
    )
    rewritten = join_document_results(docs, replacements, _replace_mentions)
    drop_materialized(mentions)
    return rewritten
