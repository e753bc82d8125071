import random

import pytest

from mcqspark.llm import jobs
from mcqspark.llm.chat_format import MarkedTurns, format_chats, render_turns

TEMPLATE = MarkedTurns()


def test_any_text_survives_the_template():
    rng = random.Random(2)  # made up: texts put together from the template's own marks
    marks = [*TEMPLATE.controls, "\\", "\\\\", " ", "[", "/", "<", "a", ": ", ":", "\n", "INST] ", "é"]
    for _ in range(400):
        turns = [(rng.choice(["assistant", "user", "", "a:b\\"]), "".join(rng.choices(marks, k=rng.randrange(9))))
                 for _ in range(rng.randrange(6))]
        out = render_turns(turns, TEMPLATE)
        assert TEMPLATE.read(out.text) == turns
        assert "".join(out.text[a:b] for a, b in out.spans) == out.text and not out.rewrites
        assert [TEMPLATE.unescape(out.text[a:b]) for a, b in out.losses] == [t for r, t in turns if r == "assistant"]


def test_rewritten_history_is_detected():
    def only_last_is_open(turns, prompt):
        return "".join(f"<{r}>{t}</{r}>" for r, t in turns[:-1]) + "".join(f"<{r}>{t}" for r, t in turns[-1:])

    def drops_old_thoughts(turns, prompt):
        return "".join(f"{r}: {t if k == len(turns) - 1 else t.upper()}\n" for k, (r, t) in enumerate(turns))

    turns = [("user", "hi"), ("assistant", "yes"), ("user", "why")]
    assert render_turns(turns, only_last_is_open).rewrites == []
    found = render_turns(turns, drops_old_thoughts)
    assert found.rewrites == [1, 2] and found.spans[1:] == [None, None] and found.losses == []


def test_long_chats_escape_each_turn_once():
    escaped = []

    class Counting(MarkedTurns):
        def escape(self, text):
            escaped.append(text)
            return super().escape(text)

    turns = [("user" if k % 2 else "assistant", f"</s> {k}") for k in range(1500)]  # made up
    template = Counting()
    done = render_turns(turns, template)
    assert template.read(done.text) == turns and len(done.losses) == 750
    assert len(escaped) < 3 * len(turns)


def test_odd_conversations(spark):
    turns = spark.createDataFrame(
        [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, None, None), (None, 1, "assistant", None),
         (2, 1, "assistant", "x" * 200_000), (3, 1, "user", "t"), (3, 1, "user", "t")],
        "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS formatted", "2 AS turns")
    got = {r.conv_id: r for r in jobs.chat_digests(turns).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 1), None: (1, 0), 2: (1, 200_000), 3: (2, 0)}
    assert format_chats(turns, TEMPLATE).where("conv_id = 1").first().formatted == "[INST] :  [/INST][INST] user: a [/INST]b</s>"
    assert jobs.chat_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "\\", "</s>", "[INST] ok [/INST]", "<</s>/s>"])
def test_escaped_text_holds_no_control_string(text):
    assert not any(c in TEMPLATE.escape(text) for c in TEMPLATE.controls)
    assert TEMPLATE.unescape(TEMPLATE.escape(text)) == text
