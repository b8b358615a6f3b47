"""Documents that contain benchmark questions, also with other numbers or names.

Texts are reduced to templates: numbers, names and units become typed slots.
Every window of five template words of a benchmark item is hashed. Documents
are cut into consecutive blocks of five words and joined on that hash: wherever
a passage starts, one in five of its windows lies on a block, so nine shared
words are enough to meet, at a fifth of the rows that all windows would give.

Two kinds of items are compared with all windows of the documents instead: those of
fewer than nine words, which may hold no whole block, and those of 14 to 18 words,
whose two or three blocks are too few to spare the one that a changed word breaks.

Blocks that match the same item at about the same distance belong to one passage:
a word more or less shifts what follows. It counts if enough blocks match and its
slots are filled consistently: a number or name of the item always stands for the
same one in the document.

Everything runs as DataFrame operations. Benchmark windows are broadcast only
if they are few enough; otherwise the same join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
BROADCAST_WINDOWS = 1_000_000
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce "
    "ounces pound pounds ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degrees"
)
# Words that are capitalised only because they open a sentence.
OPENERS = (
    "a about after all although an and another any as at because before both but by can could did do does during each "
    "either every few find first for from had has have he her here his how i if in is it its last let many more most my "
    "next no not now of on one or our out over she should since so some that the their then there these they this those "
    "through to two under until up was we were what when where which while who whose why will with would you your"
)
MOST_SHIFT = 5  # words by which the parts of a passage may be shifted against each other
WORDS = rf"(?:\S+ ){{{WINDOW - 1}}}\S+"
BLOCKS = {WINDOW: rf"({WORDS})", 1: rf"(?<!\S)(?=({WORDS}))"}  # by the step from one to the next


def marked_words(text: Column) -> Column:
    """Lower-case words joined by single spaces; ``@`` marks names and ``#`` numbers.

    A name is a run of capitalised words, without common words that open a
    sentence. A number includes its separators. Other punctuation is dropped.
    """
    openers = "|".join(word.capitalize() for word in OPENERS.split())
    plain = F.translate(F.coalesce(text, F.lit("")), "@#_", "   ")
    whole = F.regexp_replace(plain, r"(?<=\p{N})[.,](?=\p{N})", "_")
    names = F.regexp_replace(whole, rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?=\p{{Lu}}\p{{Ll}})(?!(?:{openers})(?!\p{{L}}))", "@")
    runs = F.regexp_replace(names, r"(@[\p{L}\p{M}]++)[\s-]++(?=@)", "$1_")
    numbers = F.regexp_replace(F.lower(runs), r"(\p{N}[\p{N}_]*+)", " #$1 ")
    return F.trim(F.regexp_replace(numbers, r"[^\p{L}\p{M}\p{N}@#_]+", " "))


def template(words: Column) -> Column:
    """Marked words with typed slots for names, numbers and units."""
    slots = F.regexp_replace(F.regexp_replace(words, r"@\S+", "<name>"), r"#\S+", "<number>")
    return F.regexp_replace(slots, rf"(?<!\S)(?:{UNITS.replace(' ', '|')})(?!\S)", "<unit>")


def window_key(typed: Column, words: Column) -> Column:
    """Hash by which windows meet: of the template, or of the words themselves if all are slots.

    A row of slots alone would match every list of numbers.
    """
    only_slots = typed.startswith("<") & ~typed.rlike(r"(?<!\S)[^<\s]")
    return F.when(only_slots, F.xxhash64(words)).otherwise(F.xxhash64(typed))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of every item: ``item_id``, ``step``, ``needed``, ``item_at``, ``item_words`` and ``key``.

    ``step`` is the distance of the document blocks to compare with, and
    ``needed`` how many of them must match.
    """
    words = F.split(marked_words(F.col("text")), " ")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") >= WINDOW)
    n_windows = F.size("words") - (WINDOW - 1)
    placed = items.select("item_id", "words", F.explode(F.sequence(F.lit(1), n_windows)).alias("item_at"))
    window = F.array_join(F.slice("words", F.col("item_at"), WINDOW), " ")
    step = F.when(every_window(F.size("words")), 1).otherwise(WINDOW)
    blocks = F.greatest(F.floor(n_windows / step), F.lit(1))
    half = F.greatest(F.lit(2), F.ceil(blocks / 2))
    return placed.select(
        "item_id",
        step.alias("step"),
        F.least(blocks, half).alias("needed"),
        "item_at",
        window.alias("item_words"),
        window_key(template(window), window).alias("key"),
    )


def every_window(n_words: Column) -> Column:
    """Whether an item of this length is compared with all windows of the documents."""
    return (n_words < 2 * WINDOW - 1) | n_words.between(14, 18)


def filled_slots() -> Column:
    """Pairs of (item's word, document's word) at the slots of a matched block."""
    pairs = F.arrays_zip(F.split("item_words", " ").alias("item"), F.split("doc_words", " ").alias("doc"))
    return F.filter(pairs, lambda x: x["item"].rlike("^[@#]"))


def consistent(slots: Column) -> Column:
    """Whether each of the item's values stands for one value of the document."""
    return F.size(F.array_distinct(F.transform(slots, lambda x: x["item"]))) == F.size(slots)


def joined_parts(parts: Column, step: Column) -> Column:
    """The largest part of a passage with all others that fit it: ``blocks`` and ``slots``.

    A part adds the blocks that cover new words of both texts, unless its slots
    contradict those before.
    """

    def add(passage: Column, part: Column) -> Column:
        def is_new(block: Column) -> Column:
            return ~F.exists(
                passage["blocks"],
                lambda x: (x["doc_at"] == block["doc_at"]) | (F.abs(x["item_at"] - block["item_at"]) < step),
            )

        new = F.filter(part["blocks"], is_new)
        slots = F.array_distinct(F.concat(passage["slots"], part["slots"]))
        longer = F.struct(F.concat(passage["blocks"], new).alias("blocks"), slots.alias("slots"))
        return F.when((F.size(new) > 0) & consistent(slots), longer).otherwise(passage)

    ordered = F.sort_array(parts, asc=False)
    first = F.struct(ordered[0]["blocks"].alias("blocks"), ordered[0]["slots"].alias("slots"))
    return F.aggregate(F.slice(ordered, 2, 2 * MOST_SHIFT), first, add)


def find_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a passage of a benchmark item: ``doc_id``, ``item_id``, ``n_blocks``, ``verbatim``.

    ``docs`` holds ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. A passage counts with half the blocks that a full copy has, and at
    least two where the item is long enough for them. ``verbatim`` says whether all
    slots hold the item's own values. Null texts and items of fewer than five
    words match nothing. Rows that share an id count as one document.
    """
    windows = benchmark_windows(benchmark)
    n_windows, step = windows.agg(F.count("*"), F.coalesce(F.min("step"), F.lit(WINDOW))).first()
    if n_windows <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    marked = docs.select("doc_id", marked_words(F.col("text")).alias("words"))
    typed, plain = (F.regexp_extract_all(x, F.lit(BLOCKS[step]), F.lit(1)) for x in (template(F.col("words")), F.col("words")))
    blocks = marked.select("doc_id", F.posexplode(F.arrays_zip(typed.alias("typed"), plain.alias("words"))))
    keyed = blocks.select(
        "doc_id", (F.col("pos") * step).alias("doc_at"), F.col("col.words").alias("doc_words"), window_key(F.col("col.typed"), F.col("col.words")).alias("key")
    )
    met = keyed.join(windows, "key")
    parts = met.where(F.col("doc_at") % F.col("step") == 0).groupBy(
        "doc_id", "item_id", "step", "needed", (F.col("doc_at") - F.col("item_at")).alias("distance")
    ).agg(
        F.collect_set(F.struct("doc_at", "item_at")).alias("blocks"),
        F.array_distinct(F.flatten(F.collect_set(filled_slots()))).alias("slots"),
    ).where(consistent(F.col("slots")))

    # Any two distances that differ by MOST_SHIFT at most share one of their two ranges.
    near = F.floor(F.col("distance") / MOST_SHIFT)
    part = F.struct(F.size("blocks").alias("n"), "blocks", "slots").alias("part")
    ranged = parts.select("doc_id", "item_id", "step", "needed", part, F.explode(F.array(near - 1, near)).alias("range"))
    passages = ranged.groupBy("doc_id", "item_id", "step", "needed", "range").agg(
        F.sum("part.n").alias("most"), F.collect_list("part").alias("parts")
    )
    whole = passages.where(F.col("most") >= F.col("needed")).select(
        "doc_id", "item_id", "needed", joined_parts(F.col("parts"), F.col("step")).alias("passage")
    )
    n_blocks, same = F.size("passage.blocks"), F.forall("passage.slots", lambda x: x["item"] == x["doc"])
    return whole.where(n_blocks >= F.col("needed")).groupBy("doc_id", "item_id").agg(
        F.max(n_blocks).cast("long").alias("n_blocks"), F.max(same).alias("verbatim")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_benchmarks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
