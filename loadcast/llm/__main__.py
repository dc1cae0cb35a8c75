"""The corpus jobs' command line: ``python -m loadcast.llm <job> --data-dir <folder> [options]``."""

from loadcast.cli import main
from loadcast.llm import jobs

CORPUS_JOBS = (
    jobs.quality_scores,
    jobs.quality_report,
    jobs.secret_report,
    jobs.near_duplicate_report,
    jobs.repeat_report,
    jobs.contamination_report,
    jobs.language_model_scores,
    jobs.piece_encodings,
    jobs.sentence_token_counts,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in CORPUS_JOBS}, program="loadcast.llm")
