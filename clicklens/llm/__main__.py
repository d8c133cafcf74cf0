"""Run a corpus query over a data folder and write its result as Parquet."""

import argparse

from clicklens.llm import queries
from clicklens.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_model_scores,
        queries.dropout_segmentations,
        queries.nearest_embeddings,
        queries.near_duplicate_embeddings,
        queries.secret_findings,
        queries.quality_scores,
        queries.near_duplicate_documents,
        queries.source_mix,
        queries.spelling_variants,
        queries.training_triples,
        queries.toxicity_scores,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clicklens.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--save", required=True, help="a new folder for the result")
    args = parser.parse_args()
    QUERIES[args.query](build_session(args.query), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
