"""Streaming jobs that process a table incrementally as its files arrive.

Each job processes all new files and returns its stored result, or runs continuously if ``every`` is
set. Rerunning with the same ``output_dir`` resumes from the checkpoint. Results are independent of
batch boundaries, arrival order and restarts. New files and appends are applied incrementally;
reloading or merging into a stored input triggers a full rebuild.

Sales can arrive arbitrarily late, so there are no watermarks and no late data is dropped.
Deduplication state and running totals are stored in Parquet tables. Each micro-batch is processed
as a static DataFrame, so duplicates and hot keys are pre-aggregated before the shuffle and adaptive
query execution applies.
"""
