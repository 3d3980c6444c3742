"""Test the corpus jobs end to end through the CLI."""

import random

from salesfloor.llm.bpe import decode
from salesfloor.llm.cli import main
from salesfloor.llm.vocabulary import load_vocabulary
from tests.llm.made_up import documents, generate_text


def test_clean_encode_pack_pipeline(spark, tmp_path):
    text = generate_text(random.Random(1), 500)
    # The password is a dummy test value.
    documents(spark, [(n, f'{text} pwd = "n0t!real#1"') for n in (1, 2)]).write.parquet(
        f"{tmp_path}/raw"
    )
    for command in (
        "clean copies secrets --input {0}/raw --output {0}/clean",
        "encode --tokenizer byte_bpe_50k.json --input {0}/clean --output {0}/ids",
        "pack --capacities 128 256 --input {0}/ids --output {0}/packed",
    ):
        main([arg.format(tmp_path) for arg in command.split()], spark)

    packed_df = spark.read.parquet(f"{tmp_path}/packed")
    assert {row.capacity for row in packed_df.collect()} <= {128, 256}
    aggregated_df = packed_df.selectExpr(
        "max(doc_id) AS doc_id",
        "sort_array(collect_list(struct(piece, token_ids))) AS pieces",
    )
    reassembled_df = aggregated_df.selectExpr(
        "doc_id", "flatten(pieces.token_ids) AS token_ids"
    )
    (decoded,) = decode(
        reassembled_df, load_vocabulary(spark, "byte_bpe_50k.json")
    ).collect()
    assert (decoded.doc_id, decoded.text) == (1, f'{text} pwd = "[REDACTED]"')
