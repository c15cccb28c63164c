"""Test rendered chat views and their loss masks. All chat turns are synthetic."""

import base64

import pytest

from martwright.llm.chat_rotation import encode_views, rotate_perspectives
from tests.comparing import assert_same_rows, rows
from tests.llm.building import CORPUS_SCHEMAS, with_clashing_columns

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]
SAMPLE_CONVERSATION = [
    (1, 3, "Koa", "Tea \U0001f375<|im_end|>"),
    (1, 0, "system", "Be brief."),
    (1, 2, "Ines B", "Coffee?"),
    (1, 9, "Ines B", "Both."),
    (1, 5, "Remy", ""),
]


def extract_training_spans(text, spans):
    return [text[start:end].removesuffix("<|im_end|>") for start, end in spans]


@pytest.fixture
def byte_vocabulary(tmp_path):
    """Write a vocabulary with one token per byte and return its path."""
    lines = [base64.b64encode(bytes([byte])) + b" %d" % byte for byte in range(256)]
    (tmp_path / "bytes.tiktoken").write_bytes(b"\n".join(lines))
    return str(tmp_path / "bytes.tiktoken")


def test_each_speaker_is_the_assistant_in_one_view(frame):
    views_df = rotate_perspectives(frame(TURNS_SCHEMA, SAMPLE_CONVERSATION)).select(
        "speaker", "text", "loss_spans"
    )
    views_by_speaker = {speaker: view for speaker, *view in rows(views_df)}
    assert views_by_speaker["Ines_B"][0] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nCoffee?<|im_end|>\n"
        "<|im_start|>user name=Koa\nTea \U0001f375<|im_end|><|im_end|>\n"
        "<|im_start|>user name=Remy\n<|im_end|>\n"
        "<|im_start|>assistant\nBoth.<|im_end|>\n"
    )
    assert {
        speaker: extract_training_spans(*view)
        for speaker, view in views_by_speaker.items()
    } == {
        "Ines_B": ["Coffee?", "Both."],
        "Koa": ["Tea \U0001f375<|im_end|>"],
        "Remy": [""],
    }


def test_tokens_decode_to_text_and_loss_mask_matches_spans(frame, byte_vocabulary):
    def decode_tokens(token_ids):
        special_tokens = {257: b"<|im_start|>", 258: b"<|im_end|>"}
        return b"".join(
            special_tokens.get(id_) or bytes([id_]) for id_ in token_ids
        ).decode()

    views_df = encode_views(
        rotate_perspectives(frame(TURNS_SCHEMA, SAMPLE_CONVERSATION)), byte_vocabulary
    )
    for text, spans, token_ids, mask in rows(
        views_df.select("text", "loss_spans", "input_ids", "loss_mask")
    ):
        assert decode_tokens(token_ids) == text
        assert token_ids.count(258) == len(SAMPLE_CONVERSATION)
        loss_token_ids = [
            id_ for id_, in_loss in zip(token_ids, mask, strict=True) if in_loss
        ]
        assert decode_tokens(loss_token_ids) == "".join(
            text[start:end] for start, end in spans
        )


def test_splits_long_conversation_and_trains_on_each_turn_once(frame, at_any_scale):
    turns = [(1, 7 * i, f"speaker{i % 3}", str(i)) for i in range(101)]
    views = rows(rotate_perspectives(frame(TURNS_SCHEMA, turns), max_turns=10))
    assert len(views) == 31
    assert max(len(messages) for _, _, _, messages, _, _ in views) == 10
    assert_same_rows(
        [
            (part, speaker, content)
            for _, part, speaker, _, *view in views
            for content in extract_training_spans(*view)
        ],
        [(int(text) // 10 + 1, role, text) for _, _, role, text in turns],
    )


def test_handles_edge_case_rows(frame):
    long_text = "x" * 100_000
    turns = [
        *[(1, None, "a", "last"), (1, 1, "b", "tied"), (1, 1, "a", long_text)],
        *[(2, 0, " ", None), (2, 0, None, None)],
        *[(3, 0, "system", "alone"), (None, 0, "a", "stray"), (None, 0, "a", "stray")],
    ]
    views_df = rotate_perspectives(with_clashing_columns(frame(TURNS_SCHEMA, turns)))
    assert_same_rows(
        views_df.select("conv_id", "speaker", "messages.content"),
        [
            *((1, speaker, [long_text, "tied", "last"]) for speaker in "ab"),
            (2, "unknown", ["", ""]),
            (None, "a", ["stray", "stray"]),
        ],
    )
