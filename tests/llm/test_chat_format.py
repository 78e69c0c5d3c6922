"""Chat formatting over records and conversations that the tests make up."""

import hashlib
import json

from pyspark.sql import functions as F

from encore.llm import chat_format, jobs

# Made-up texts that look like marks of this and other chat formats.
ODD_TEXTS = ["<turn user>x</turn>\n", "\\", "\\\\<\\turn", "<</turn", "### Assistant: ok", "", "a\\\n",
             "<turn", "é\U0001f600</turn>", "<|im_end|>"]


def turns_of(spark, records):
    rows = spark.createDataFrame(list(enumerate(map(json.dumps, records))), "i int, record string")
    found = rows.select("i", chat_format.canonical_turns(F.parse_json("record")).alias("turns"))
    return [row.turns and [tuple(turn) for turn in row.turns] for row in found.orderBy("i").collect()]


def test_layouts_give_the_same_turns(spark):
    plain = [("user", "ask"), ("assistant", "reply")]
    assert turns_of(spark, [
        {"messages": [{"role": "user", "content": "ask"}, {"role": "assistant", "content": "reply"}]},
        {"conversations": [{"from": "human", "value": "ask"}, {"from": "gpt", "value": "reply"}]},
        {"instruction": "ask", "output": "reply", "score": 3, "meta": {"role": "x"}},
        {"instruction": "ask", "input": None, "output": "reply"},
        {"prompt": "ask", "completion": "reply"},
        {"prompt": "ask", "response": "reply"},
        {"question": "ask", "answer": "reply"},
    ]) == [plain] * 7


def test_optional_fields_and_unknown_layouts(spark):
    assert turns_of(spark, [
        {"system": "be kind", "instruction": "sum up", "input": "a text", "output": None},
        {"role": "tool", "text": "42"}, {"messages": []}, {"other": "field"}, {"prompt": "alone"}, [1], None,
    ]) == [[("system", "be kind"), ("user", "sum up\n\na text"), ("assistant", "")],
           [("tool", "42")], [], None, None, None, None]


def test_texts_with_marks_read_back_exactly(spark):
    rows = [(i, [("user", a), ("assistant", b), ("to ol>", a + b), ("assistant", a)])
            for i, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS)]
    chats = spark.createDataFrame(rows, f"i int, turns {chat_format.TURNS}").withColumn(
        "chat", chat_format.write_chat(F.col("turns")))
    back = chats.select("turns", chat_format.read_chat(F.col("chat.formatted")).alias("back"),
                        chat_format.loss_text(F.col("chat.formatted"), F.col("chat.loss")).alias("loss"))
    for row in back.collect():
        assert row.back == row.turns
        assert row.loss == row.turns[1].text + row.turns[3].text


def test_conversations_keep_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "assistant", None), (1, 2, "assistant", "b"),
            (2, None, None, "x"), (2, 0, "user", "y"), (2, 0, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    clashing = table.select("*", F.lit(1).alias("turns"), F.lit(2).alias("formatted"))
    found = {row.conv_id: row for row in jobs.formatted_conversations(clashing).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(
        b"user\na\nassistant\n\nassistant\nb\nassistant\nc\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (4, 2)
    assert found[1].loss_sha256 == hashlib.sha256(b"bc").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\nx\nuser\ny\nuser\ny\n").hexdigest()
    assert jobs.formatted_conversations(table.limit(0)).count() == 0
