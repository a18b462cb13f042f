"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` that reads the
landed tables under ``data_dir``, runs its transforms, writes its outputs under
the session's checkpoint folder where it has any, and returns its result frame."""
