"""Command-line interface: `python -m waybill.llm <job> <input dir> <new output dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from waybill.llm.alignment import token_alignments
from waybill.llm.chat import rendered_conversations
from waybill.llm.embedding_dedup import near_vector_groups
from waybill.llm.exact_dedup import exact_copies
from waybill.llm.jaccard_join import near_copy_groups
from waybill.llm.language import document_languages
from waybill.llm.mixing import source_mix
from waybill.llm.packing import packed_pieces
from waybill.llm.pseudo_likelihood import pseudo_likelihood_scores
from waybill.llm.quality import quality_scores
from waybill.llm.spelling import spelling_variants
from waybill.llm.substring_dedup import repeated_passages
from waybill.llm.toxicity import toxicity_scores
from waybill.session import build_session

JOBS = [
    document_languages,
    quality_scores,
    toxicity_scores,
    pseudo_likelihood_scores,
    exact_copies,
    near_copy_groups,
    near_vector_groups,
    repeated_passages,
    spelling_variants,
    token_alignments,
    source_mix,
    packed_pieces,
    rendered_conversations,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="waybill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "input", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
