"""Structured Streaming jobs over a landing folder that receives message or reply files.

Every job keeps its progress in a checkpoint folder and is run with the
``availableNow`` trigger (process what has landed, then stop) or any other
trigger; a stopped job resumes from its checkpoint without loss or repeats.
Appends go through Spark's file sink, whose commit log makes each
micro-batch visible all at once and exactly once; keyed results are kept
as per-batch partial aggregates written under the batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""
