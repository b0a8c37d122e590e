import numpy as np
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyworks.llm.corpus import tokenizer_path
from tests.llm.texts import bag, documents, generate_prose


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [(n, generate_prose(n, 200), "en", "ab"[n % 2]) for n in range(38)]
    clean += [
        (None, generate_prose(90, 200), None, "a"),
        (39, generate_prose(91, 200), "en", "b"),
        (40, generate_prose(92, 20_000), "en", None),
    ]
    duplicates = [
        clean[0],
        (50, clean[1][1], "en", "a"),
        (51, clean[2][1] + " more", "en", "b"),
    ]
    low_quality = [
        (60, None),
        (61, ""),
        (62, generate_prose(62, 300).upper()),
        (63, "again and " * 99),
    ]
    docs_df = documents(
        spark, clean + duplicates + low_quality, "kept document size ids"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    token_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    filtered_df, deduped_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        filtered_df.columns == deduped_df.columns == mixed_df.columns == docs_df.columns
    )
    assert bag(row[:4] for row in filtered_df.collect()) == bag(clean + duplicates)
    assert bag(row[:4] for row in deduped_df.collect()) == bag(clean)
    assert bag(row[:4] for row in mixed_df.collect()) == bag(clean + clean[:-1])
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    decoded = (
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()))
        for row in token_rows
    )
    assert bag(decoded) == bag(row[:2] for row in clean + clean[:-1])


def test_encode_stage_returns_decoded_text_for_every_row(spark, tmp_path):
    rows = [
        (1, "Two words"),
        (1, "Two words"),
        (2, None),
        (3, ""),
        (None, "a▁mark"),
        (4, generate_prose(4, 2_000)),
    ]
    tokens_df = corpus_pipeline.encode(spark, documents(spark, rows), str(tmp_path))
    expected = [*rows[:2], (2, ""), (3, ""), (None, "a mark"), rows[-1]]
    assert bag(tokens_df.select("doc_id", "decoded").collect()) == bag(expected)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
