"""The batch jobs. Each is a function of a session and an input folder that returns a DataFrame.

A job that only reads takes the folder as its `source`, and runs on stored tables if it is given
`stores.over(folder)` in its place. A job that works on the stores takes `data_dir` and `stores`.
Without `stores` it makes a trial run on scratch stores that start out with the folder's tables.
"""
