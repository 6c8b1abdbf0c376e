"""The whole pipeline over a small folder with odd rows. All texts are made up."""

import os
import random

import corpus_pipeline
from kinlink.llm.bpe import Codec


def test_pipeline_keeps_one_of_each_text(spark, scratch):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choice(["river", "stone", "light", "Über", "naïve", "walks", "slowly"]) + str(rng.randrange(99)) for _ in range(40)) + "."
    texts = [sentence() for _ in range(30)]
    near = texts[0].split(" ")
    near[-1] = "changed."
    rows = [(i, t, "en", rng.choice("ab"), len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[3], "en", "a", 1), (51, texts[3].replace("s", "S"), "en", "b", 1), (52, " ".join(near), None, "a", 1),
             (53, None, None, None, None), (54, "", "en", "c", 0), (55, "", "en", "c", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    corpus = corpus_pipeline.run(spark, str(scratch)).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as ranks:
        codec = Codec(ranks.read())
    decoded = {codec.decode_bytes(r.ids).decode() for r in corpus}
    assert {r.doc_id for r in corpus} >= set(range(1, 30)) - {3}
    assert len({t.lower() for t in decoded if t} & {t.lower() for t in texts}) in (29, 30)
    assert len({r.doc_id for r in corpus} & {3, 50, 51}) == 1 and len({r.doc_id for r in corpus} & {0, 52}) == 1
