import pytest

#: Made-up texts for the tests: ordinary ones, copies, near copies, and odd values.
WORDS = [f"w{i * i % 97}x{i}" for i in range(400)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = " ".join(WORDS[:120])
    rows = [
        (1, base), (2, base), (3, base.replace("w1x1 ", "other ", 1)), (4, base.upper()), (5, None), (6, ""), (7, " \t\n "),
        (8, "one"), (9, "one two"), (10, "ONE  two"), (11, "so so so so " * 30), (12, " ".join(WORDS[200:260]) + " " + base[:300]),
        (13, "é ü 日本 😀 " + " ".join(WORDS[200:260])), (14, " ".join(WORDS) * 40), (15, "x" * 50_000), (None, base)]
    rows += [(100 + i, " ".join(WORDS[20:140 - i % 3] + [f"n{i}"] * (i % 5))) for i in range(40)]
    return spark.createDataFrame([(d, t, "s", 0, 0, 0.5) for d, t in rows],
                                 "doc_id long, text string, node string, region int, n_words int, score double").repartition(5)
