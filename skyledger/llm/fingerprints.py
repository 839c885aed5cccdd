"""Document fingerprints as threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range. Its size follows the document's, so two fingerprints estimate how much
of a short document stands in a very long one, and the fingerprint of a
collection is the union of its documents' fingerprints. The smallest hash is
kept in any case, so that short texts have a fingerprint too. Everything is
built from Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
_HASH_BITS = 40
_KEPT_BITS = 3      # one shingle in 2**3 is kept
_THRESHOLD = 1 << (_HASH_BITS - _KEPT_BITS)
_BUCKET_ROWS = 5_000
_MOST_BUCKETS = 10_000


def sketch(text: Column) -> Column:
    """Sorted hashes (array of longs) of the kept shingles; empty without words."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))), 64 - _HASH_BITS))

    # One-element transforms give the words and the hashes a name, so that each is computed once.
    kept = F.transform(F.transform(F.array(words), hashes), lambda h: F.array_union(
        F.array(F.array_min(h)), F.filter(h, lambda x: x < F.lit(_THRESHOLD))))
    return F.when(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")) == "", F.array().cast("array<bigint>")).otherwise(
        F.array_sort(kept[0]))


def as_string(sketch: Column) -> Column:
    """A sketch as fixed-width hexadecimal numbers in ascending order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), _HASH_BITS // 4, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / F.greatest(either, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has no words.

    Only hashes below the threshold count, since every sketch keeps those of
    its text. A short text may have none; its share is unknown then (null).
    """
    below = F.filter(a, lambda x: x < F.lit(_THRESHOLD))
    return F.when(F.size(a) == 0, F.lit(1.0)).when(
        F.size(below) > 0, F.size(F.array_intersect(below, b)) / F.greatest(F.size(below), F.lit(1)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending ``doc_id``; the first follows the last.

    Rows are dealt into ranges of ``doc_id`` between approximate quantiles. A
    range's highest row is copied to the range above, whose last row it
    follows, so each range is ordered on its own and texts move once.
    """
    rows, highest = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    ranges = min(_MOST_BUCKETS, rows // _BUCKET_ROWS + 1)
    bounds = []
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        bounds = sorted({b for b in docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] if b < highest})
    steps = [1 << i for i in reversed(range(max(1, len(bounds)).bit_length()))]
    ends = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>") if bounds else F.array().cast("array<bigint>")
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(ends, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
    home = F.coalesce(below, F.lit(0)) if bounds else F.lit(0)
    guest = F.when(F.col("doc_id") == F.lit(highest), F.lit(0)).when(
        F.col("doc_id") == F.get(ends, F.col("_home")), F.col("_home") + 1)
    places = F.array_compact(F.array(
        F.struct(F.col("_home").alias("range"), F.lit(False).alias("guest")),
        F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))
    placed = docs.withColumn("_home", home).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy(
        F.col("_place.guest"), F.col("doc_id").desc_nulls_last())
    return placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where(
        "not _place.guest").drop("_home", "_place")


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``sketch`` and its string form ``fingerprint`` to every row, from the whole ``text``.

    Null texts count as empty and have an empty fingerprint, as have texts of
    white space. Equal texts have equal fingerprints. Other columns stay; ones
    of these two names are replaced.
    """
    return docs.withColumn("sketch", sketch(F.coalesce("text", F.lit("")))).withColumn("fingerprint", as_string(F.col("sketch")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit of half the text, and to another document.

    The edited text has the last half of its characters replaced by as many
    from the beginning of the next document in descending ``doc_id`` (after the
    last, the first). Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the resemblances
    ``near_edited`` and ``near_next``, one row per input row. An empty table
    gives an empty result; a row without ``doc_id`` comes after all others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    next_text = F.coalesce("next_text", F.lit(""))
    edited = with_next(texts, ["text", "sketch"]).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
        F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                 F.substring(next_text, F.lit(1), half)).alias("edited"))
    edited = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    none = F.array().cast("array<bigint>")
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_string(F.col("sketch")).alias("fingerprint"), as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.coalesce("next_sketch", none)).alias("near_next"))
