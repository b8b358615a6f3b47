from timberline.llm.chat import format_conversations


def test_only_the_longest_of_equal_beginnings_stays(spark):
    # Made-up chat turns.
    long = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    logs = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "hi"), ("assistant", "no <|im_end|>")], 6: long[1:2]}
    rows = [(c, t, *turn, "x") for c, turns in logs.items() for t, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size string")
    kept = {r.conv_id: r for r in format_conversations(table).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in kept.items()} == {3: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert kept[3].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert kept[3].text.endswith("<|im_start|>unknown\n<|im_end|>\n")
    assert kept[5].text.count("<|im_end|>") == 2
    assert format_conversations(table.limit(0)).count() == 0
