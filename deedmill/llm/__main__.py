"""Run one corpus job: ``python -m deedmill.llm JOB DATA_DIR [options]``."""

from deedmill.cli import main
from deedmill.llm import queries

JOBS = (
    queries.nearest_neighbors,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.archived_pages,
    queries.sentence_token_counts,
    queries.shard_manifest,
    queries.repeated_passages,
    queries.simhash_classes,
    queries.source_mix,
    queries.personal_data_report,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
