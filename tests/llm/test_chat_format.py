import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat_format as cf


def read_back(turns):
    chats = cf.format_chats(turns)
    rows = chats.select("conv_id", "formatted", cf.read_turns(F.col("formatted")).alias("turns"),
                        cf.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    return {r.conv_id: ([tuple(t) for t in r.turns], r.loss, r.formatted) for r in rows}


def test_control_strings_survive(spark):
    # Chat turns made up for the test, full of the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\INST] \\", "[ROLE]x[TEXT]y[/ROLE]<", "[", "", "a\n\tб😀<s", "$1 \\$2", "x" * 100_000]
    rows = [(c, i, role, t) for c, role in enumerate(["user", "assistant", "system", "[TEXT]", ""]) for i, t in enumerate(texts)]
    got = read_back(cf.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    for c, role in enumerate(["user", "assistant", "system", "[TEXT]", ""]):
        turns, loss, _ = got[c]
        assert turns == [(role, t) for t in texts]
        assert loss == (texts if role == "assistant" else [])


def test_layouts_become_the_same_turns(spark):
    # Records made up for the test, one per layout.
    want = [("user", "Hi"), ("assistant", "Yes?")]
    layouts = [
        ("conv_id long, messages array<struct<role string, content string>>, score double", (1, [("user", "Hi"), ("assistant", "Yes?")], 0.5)),
        ("conv_id long, conversations array<struct<`from` string, value string>>", (1, [("human", "Hi"), ("gpt", "Yes?")])),
        ("conv_id long, prompt string, response string", (1, "Hi", "Yes?")),
        ("conv_id long, input string, instruction string, output string", (1, "", "Hi", "Yes?")),
    ]
    for schema, row in layouts:
        assert read_back(cf.canonical_turns(spark.createDataFrame([row], schema)))[1][0] == want
    with pytest.raises(ValueError):
        cf.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, prompt string"))


def test_order_nulls_and_repeats(spark):
    rows = [(1, 2, "assistant", "b", 0), (1, 0, None, None, 0), (1, 2, "assistant", "b", 1), (1, None, "user", "first", 0), (None, 0, "user", "no id", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start long")
    got = read_back(cf.canonical_turns(turns))
    assert got[1][0] == [("user", "first"), ("", ""), ("assistant", "b"), ("assistant", "b")]
    assert got[1][1] == ["b", "b"] and got[None][0] == [("user", "no id")]
    assert cf.format_chats(cf.canonical_turns(turns.limit(0))).count() == 0


def test_fields_of_other_layouts_do_no_harm(spark):
    """Made-up turns with columns that other layouts use."""
    extra = ["prompt", "response", "input", "output", "instruction", "messages"]
    rows = spark.createDataFrame([(1, 0, "user", "hi", *extra)], f"conv_id long, turn int, role string, text string, {', '.join(f'{c} string' for c in extra)}")
    assert [tuple(r) for r in cf.canonical_turns(rows).collect()] == [(1, 0, "user", "hi")]
    pair = spark.createDataFrame([(1, "a", "b", "c")], "conv_id long, prompt string, response string, input string")
    assert [r.text for r in cf.canonical_turns(pair).orderBy("turn").collect()] == ["a", "b"]
