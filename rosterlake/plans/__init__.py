"""Batch jobs that connect sources, operators and stored tables.

Each module has two kinds of function. Those taking a `Warehouse` modify caller-managed tables.
Those taking `(spark, input_dir)` run an end-to-end job on an input directory and return its result.
They write to `output_dir`, or to a new directory in shared scratch space. Reruns with the same
`output_dir` are idempotent: the job resumes without applying anything twice.
"""
