"""Run a job from the shell: ``python -m revlens <job> <path> ...``.

Jobs and their arguments:

  review_summary      REVIEWS_JSONL REPORT_DIR
  city_ratings        REVIEWS_JSONL BUSINESSES_JSONL OUTPUT_CSV_DIR
  compare_layouts     REVIEWS_JSONL REPORT_DIR [N_PARTITION]
  similar_businesses  RATINGS_CSV OUTPUT_CSV_DIR
  load_ratings        RATINGS_CSV TABLE_DIR
  load_businesses     BUSINESSES_JSONL TABLE_DIR
  load_reviews        REVIEWS_JSONL TABLE_DIR
  dedupe_reviews      REVIEWS_JSONL TABLE_DIR
  rating_model        RATINGS_CSV MODEL_DIR PREDICTIONS_DIR
  ingest_review_feed  REVIEWS_JSONL FEED_TABLE STORE_DIR [TABLE_DIR]
  stream_review_feed  FEED_DIR REVIEWS_JSONL STATE_DIR CHECKPOINT_DIR [TABLE_DIR]
  fit_rating_model    RATINGS_CSV MODEL_DIR
  predict_ratings     MODEL_DIR PAIRS_CSV OUTPUT_DIR
  fit_text_ratings    REVIEWS_JSONL MODEL_DIR
  predict_text_ratings MODEL_DIR TEXTS_JSONL OUTPUT_DIR
"""

from __future__ import annotations

import sys

from revlens.jobs import JOBS
from revlens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[1] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    name, args = argv[1], argv[2:]
    if name == "compare_layouts" and len(args) == 3:
        args[2] = int(args[2])
    spark = build_session(f"revlens-{name}")
    try:
        JOBS[name](spark, *args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
