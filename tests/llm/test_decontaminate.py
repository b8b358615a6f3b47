from timberline.llm.decontaminate import find_benchmarks

ITEM = "In short, Tom bought 12 apples for 3 dollars and gave Ann 12 of them before he paid 3 dollars more."


def test_finds_copies_and_new_parameters(spark, docs):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    texts = [
        f"Some words before. {ITEM} And after.",
        ITEM.replace("12", "40").replace("Tom", "Bob").replace("dollars", "euros"),
        ITEM.replace("12 of", "41 of").replace("3 dollars more", "8 euros more"),  # same number, two meanings
        None, "", "Tom bought apples", f"{ITEM} {ITEM}",
    ]
    rows = find_benchmarks(docs(texts, extra="x"), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.verbatim for r in rows} == {(0, 1): True, (1, 1): False, (6, 1): True}
    assert find_benchmarks(docs([]), benchmark).count() == 0
    assert find_benchmarks(docs(texts), benchmark.limit(0)).count() == 0


def test_every_offset_of_a_passage_is_found(spark, docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    passage = benchmark.first().text
    table = docs([f"{'pad ' * n}{passage} end" for n in range(12)])
    assert find_benchmarks(table, benchmark).count() == 12


def test_new_values_may_have_another_number_of_words(spark, docs):
    item = (
        "Maria walks 7 miles along the quiet river every morning and then 950 steps back "
        "to the old house where her brother paints 4 wooden doors before lunch."
    )
    short = "A farmer sold 12 baskets of ripe apples at the market on the hill."
    benchmark = spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")
    changed = item.replace("7", "7.5").replace("950", "1,200").replace("Maria", "Anna Lena Berg")
    longer = item.replace("quiet river", "quiet little river").replace("old house", "old red house")
    texts = [f"{'pad ' * n}{text} end" for n in range(5) for text in (changed, longer)]
    texts += [f"{'pad ' * n}{short.replace('ripe', new)} end" for n in range(5) for new in ("green", "very ripe")]
    found = {(r.doc_id, r.item_id) for r in find_benchmarks(docs(texts), benchmark).collect()}
    assert found == {(n, 1 if n < 10 else 2) for n in range(20)}


def test_short_items_are_found_at_every_offset(spark, docs):
    words = "one two three four five six seven eight".split()
    benchmark = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(5, 9)], "item_id long, text string")
    table = docs([f"{'pad ' * n}{' '.join(words)} end" for n in range(5)])
    found = {(r.doc_id, r.item_id) for r in find_benchmarks(table, benchmark).collect()}
    assert found == {(n, item) for n in range(5) for item in range(5, 9)}


def test_lists_of_numbers_match_only_their_copies(spark, docs):
    numbers = [[(7 * i * i + 13 * n) % 997 for i in range(12)] for n in range(4)]
    items = [(n, "Sort these values: " + ", ".join(map(str, row))) for n, row in enumerate(numbers[:2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [" ".join(str((31 * i) % 1009) for i in range(200)), f"So it says. {items[1][1]} and more", ", ".join(map(str, numbers[3]))]
    assert [(r.doc_id, r.item_id, r.verbatim) for r in find_benchmarks(docs(texts), benchmark).collect()] == [(1, 1, True)]
