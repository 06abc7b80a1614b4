"""Reports and jobs, each exposed as a function of `(spark, folder)`, where `folder` contains an extract.

An extract (see `extract`) is a snapshot of a deployment's source tables. Reports derive their
inputs from it. Jobs and streams replay it into a new lake under `spark.checkpoint.dir` and return
the data they wrote. Each function has a `.sql` file of the same name that independently defines
its expected result; see `statements`.
"""
