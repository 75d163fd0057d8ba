"""The corpus pipeline drops or cleans one planted document per stage and keeps the others whole."""

import os
import random

import corpus_pipeline
from smogcast.llm import hard_negatives, vector_duplicates, whitening
from smogcast.llm.byte_bpe import decode_column, read_definition


def test_every_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(9)
    vocabulary = ["".join(rnd.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vel"]) for _ in range(rnd.randint(1, 3))) for _ in range(900)]

    def prose(n=120):
        words = [rnd.choice(vocabulary) for _ in range(n)]
        return " ".join(w.capitalize() + "" if i % 12 == 0 else w + "." if i % 12 == 11 else w for i, w in enumerate(words))

    texts = {i: prose() for i in range(60)}
    item = prose(40)
    texts |= {100: texts[0] + " more", 101: f"{prose()} {item} {prose()}", 102: f'{prose()} password = "hunter2$X9q!zz" {prose()}',  # made up
              103: "buy now " * 90, 104: "", 105: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: r.text for r in packed.select("doc_id", decode_column(packed.token_ids, definition).alias("text")).collect()}
    assert found == {i: texts[i] for i in range(60)} | {102: texts[102].replace("hunter2$X9q!zz", "[secret]")}


def test_embedding_queries_on_a_folder(spark, tmp_path):
    rnd = random.Random(10)
    rows = [(i, [rnd.gauss(0, 0.1) for _ in range(8)], i % 3) for i in range(210)]
    rows += [(210, rows[5][1], 2), (211, None, 1), (212, [float("nan")] * 8, 1), (213, rows[0][1], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))

    white = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(white) == 212 * 8 and {r.n for r in white} == {210} and {r.component for r in white} == set(range(1, 9))
    classes = {r.vec_id: r for r in vector_duplicates.embedding_classes(spark, str(tmp_path)).collect()}
    assert len(classes) == 214 and classes[210].component_id == 5 and not classes[210].kept and classes[211].kept

    label = {i: None if a is None else (a + 1) % 10 if i % 7 == 0 else a for i, _, a in rows}
    mined = hard_negatives.embedding_hard_negatives(spark, str(tmp_path)).collect()
    assert {r.anchor_id for r in mined} == {0, 100, 200}
    assert all(label[r.anchor_id] == label[r.positive_id] != label[r.negative_id] for r in mined)
    assert all(80 * r.positive_score <= 100 * r.negative_score <= 100 * r.positive_score for r in mined)
