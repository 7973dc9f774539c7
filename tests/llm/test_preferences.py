"""Test preference formatting against a pure-Python reference. All chat turns are synthetic."""

import random
from os.path import commonprefix

from signalyard.llm.preferences import ChatTemplate, format_preferences
from signalyard.sources.local import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import executed_plan

TURNS_SCHEMA = (
    "pair_id bigint, preferred boolean, turn bigint, role string, text string"
)


def render_chatml(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_spans(example, column: str) -> list[str]:
    return [example[column][start:end] for start, end in example[f"{column}_mask"]]


def random_pairs() -> list[tuple[list, list]]:
    rng = random.Random(2)

    def generate_turns() -> list[tuple]:
        roles = ["user", "assistant"]
        texts = ["", "a", "é😀\n"]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(6))]

    shared_turns = [(generate_turns(), generate_turns()) for _ in range(80)]
    return [
        (prefix + generate_turns() + suffix, prefix + generate_turns() + suffix)
        for prefix, suffix in shared_turns
    ]


def test_chunks_concatenate_to_prompt_and_masked_completions(spark):
    pairs = random_pairs()
    rows = [
        (pair_id, preferred, turn_index, *turn)
        for pair_id, conversations in enumerate(pairs)
        for preferred, conversation in zip((True, False), conversations)
        for turn_index, turn in enumerate(conversation)
    ]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).repartition(4)
    for turns_per_chunk in (1000, 2):
        result_df = format_preferences(turns_df, turns_per_piece=turns_per_chunk)
        examples = result_df.orderBy("piece").collect()
        for pair_id, conversations in enumerate(pairs):
            chunks, prompt_turns = [
                e for e in examples if e.pair_id == pair_id
            ], commonprefix(conversations)
            assert "".join(chunk.prompt for chunk in chunks) == render_chatml(
                prompt_turns
            )
            for column, conversation in zip(("chosen", "rejected"), conversations):
                completion_turns = conversation[len(prompt_turns) :]
                assert "".join(chunk[column] for chunk in chunks) == render_chatml(
                    completion_turns
                )
                expected_spans = [
                    f"{text}<|im_end|>"
                    for role, text in completion_turns
                    if role == "assistant"
                ]
                assert [
                    text
                    for chunk in chunks
                    for text in extract_loss_spans(chunk, column)
                ] == expected_spans
    assert "Python" not in executed_plan(result_df)


def test_handles_edge_cases_with_custom_template(spark):
    long_text = "x" * 10**6
    rows = [(None, None, 0, "u", "hi</>"), (None, True, 1, "bot", long_text)]
    rows += [(None, False, 1, "bot", None)]
    rows += [
        (1, True, 0, None, "same"),
        (1, False, 0, None, "same"),
        (1, False, 0, None, "same"),
    ]
    rows += [
        (2, True, 0, "bot", "b"),
        (2, True, 0, "bot", "a"),
        (2, True, None, "u", "first"),
    ]
    turns_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, TURNS_SCHEMA), "chosen", "prompt", "fork"
    )
    examples_df = format_preferences(
        turns_df, ChatTemplate("<>", ": ", "</>", "", "bot")
    )
    assert [e[3:6] + (e.usable,) for e in examples_df.orderBy("pair_id").collect()] == [
        ("<>u: hi< /></>", f"<>bot: {long_text}</>", "<>bot: </>", True),
        ("<>unknown: same</>", "", "", False),
        ("", "<>u: first</><>bot: a</><>bot: b</>", "", False),
    ]
    assert format_preferences(turns_df.limit(0)).collect() == []
