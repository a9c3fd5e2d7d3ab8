"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each module mirrors the job module of the same name, and each constant is named after its job.
The tests compare each job's output with the result of its reference query.
"""
