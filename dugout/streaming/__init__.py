"""Tables maintained incrementally by Structured Streaming as input files arrive.

Per-key state is held in Spark's state store, so a micro-batch never reads its target table and writes only the
affected rows. These jobs accept arbitrarily late data, so none uses a watermark. Replaying a batch produces the same
rows, so restarts cause no data loss or duplicates.
"""
