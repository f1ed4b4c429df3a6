"""Run a corpus job with `python -m scoreloom.llm JOB DATA OUTPUT` or through spark-submit."""

import argparse

from scoreloom.llm.jobs import JOBS
from scoreloom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="scoreloom.llm")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data", help="a folder of NAME.parquet tables")
    parser.add_argument("output", help="a new folder for the job's result, as Parquet")
    args = parser.parse_args()
    result_df = JOBS[args.job](build_session(args.job), args.data)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
