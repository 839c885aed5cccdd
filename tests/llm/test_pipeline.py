"""The corpus pipeline from end to end, on made-up documents."""

from random import Random

import corpus_pipeline


def _prose(random, n):
    return " ".join("".join(random.choice("aeioulnrst") for _ in range(random.randrange(2, 9))) for _ in range(n))


def _folder(spark, path, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    random = Random(5)
    texts = {i: _prose(random, 80) for i in range(60)}
    texts |= {100 + i: "horrid vile scum " * 12 + _prose(random, 20) for i in range(40)}  # stands for toxic text
    passage = _prose(random, 60)
    texts |= {200: texts[1], 201: texts[2] + " more", 202: passage + " " + _prose(random, 90), 203: _prose(random, 90) + " " + passage,
              204: None, 205: "", 206: _prose(random, 90)}
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()]
    folder = _folder(spark, tmp_path, rows, [(i, 1, int(100 <= i < 200)) for i in texts if i < 200])
    kept, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert not any(100 <= i < 200 for i in kept["toxicity"]) and set(range(60)) | {200, 206} <= set(kept["toxicity"])
    assert set(kept["toxicity"]) - set(kept["near copies"]) == {200, 201}
    passages = kept["repeated passages"]
    assert passage in passages[202].text and passage not in passages[203].text and passages[206].text == texts[206]
    assert set(kept["mixing"]) == set(passages) and set(kept["tokens"]) == set(passages)
    assert all(r.n_tokens > 0 for i, r in kept["tokens"].items() if texts[i])


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    result = corpus_pipeline.run(spark, _folder(spark, tmp_path, [], []))
    assert result.count() == 0 and result.columns == ["doc_id", "source", "lang", "ids", "n_tokens"]
