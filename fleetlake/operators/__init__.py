"""DataFrame-to-DataFrame operators of the lake.

Each operator takes DataFrames and parameters and returns a lazy DataFrame;
none collects data. Reading and writing stored tables is left to
``fleetlake.sources`` and the layer jobs in ``fleetlake.plans``.
"""
