"""Structured Streaming versions of the intake and report jobs.

Each job reads an arriving table as a stream, keeps its progress in
the checkpoint folder and writes its state and output as tables per
micro-batch, so a stop and restart neither loses nor repeats work. The
reader functions turn what the stream wrote into the current result.
"""
