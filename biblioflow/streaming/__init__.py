"""Long-running stream jobs: the stock consumer, event intake, request
admission and the raw topic scan.

Every stream records its progress in a checkpoint folder, so a stop and
restart resumes after the last committed micro-batch; sinks write one
folder per micro-batch id, overwriting it when a batch is retried, so a
retried batch never publishes twice.
"""
