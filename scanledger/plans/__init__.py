"""End-to-end jobs that read inputs, apply operators, write outputs and return the result.

Every job is called as ``job(spark, data)``; see `scanledger.sources.inputs` for supported ``data`` values.
Jobs that write results also take ``output``, described in `scanledger.sources.outputs`.
"""
