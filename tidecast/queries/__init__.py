"""Entry points that each run one job on the input tables in a directory.

Every query takes a session and ``data_dir``, and returns a DataFrame. Queries that write also take
``output_dir``, the workspace whose store, registry and logs they update; it defaults to a new
directory under ``spark.checkpoint.dir``. Queries that take a ``run_id`` are idempotent: calling one
again with the same id resumes that run and skips completed work.
"""
