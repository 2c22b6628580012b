"""Structured Streaming jobs over file sources.

Each `start_*` function returns the running query, and the matching `read_*` function reads its current output.
Jobs checkpoint to `<output>/checkpoint`, so a restart with the same output directory resumes
without losing or duplicating rows. Each job also has a query function taking `(spark, sf_dir)` that
replays a whole stored table through the job and returns the final result.
"""
