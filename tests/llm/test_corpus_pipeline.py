"""The whole pipeline on small tables built here, with columns whose names the operators use themselves."""

import corpus_pipeline

CLASHES = ("score", "items", "spans", "n_words", "thresholds", "settled", "_source", "hash", "document", "dropped")


def prose(seed, words=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 997}" for i in range(words))


def tables(spark, folder, rows):
    extra = ", ".join(f"{name} string" for name in CLASHES)
    docs = spark.createDataFrame([(i, t, s, *["x"] * len(CLASHES), {"a": 1}) for i, t, s in rows],
                                 f"doc_id long, text string, source string, {extra}, tags map<string,int>")
    docs.write.parquet(f"{folder}/documents.parquet")
    # Made up for the test: an invented slur marks toxic texts.
    spark.createDataFrame([(i, int("grumbolit" in (t or ""))) for i, t, _ in rows if i is not None], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(600, 12))], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_every_stage_takes_effect_and_keeps_clean_rows(spark, tmp_path):
    toxic = [(i, prose(i) + " grumbolax grumbolit", "a") for i in range(300, 500)]
    clean = [(i, prose(i), "ab"[i % 2]) for i in range(200)]
    copies = [(1000, prose(3), "b"), (1000, prose(3), "b"), (1001, prose(4) + " more", None)]
    leaked = [(2000, prose(700) + " " + prose(600, 12), "a")]
    odd = [(3000, None, None), (3001, "", "a"), (None, prose(800), "b")]
    docs, kept = tables(spark, tmp_path, toxic + clean + copies + leaked + odd), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = [row.doc_id for row in docs.collect()]
        assert "tags" in docs.columns and set(CLASHES) <= set(docs.columns)
    good = {i for i, *_ in clean + odd}
    assert good <= set(kept["toxicity"]) and len(set(kept["toxicity"]) & {i for i, *_ in toxic}) < 10
    assert sorted(kept["near_duplicates"], key=str) == sorted(set(kept["toxicity"]) - {1000, 1001}, key=str)
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {2000}
    assert set(kept["mixing"]) <= set(kept["decontamination"])
    assert len(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()) == len(kept["mixing"])


def test_empty_tables(spark, tmp_path):
    tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
