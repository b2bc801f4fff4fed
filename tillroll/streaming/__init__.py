"""Continuous cleansing of arriving receipt lines and stock snapshots, and the mart fed by them.

Every stream keeps, per business key, the distinct rows seen so far in
Spark's checkpointed state store and emits a new revision of the key's output
rows whenever the key changes.  Revisions are appended to event tables, one
folder per micro-batch (so a replayed batch overwrites itself); the clean and
quarantine sinks are the latest revision of every key.
"""
