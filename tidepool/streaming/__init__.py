"""Continuous versions of registration, landing and the silver merge.

Deliveries are read as a file stream. Each micro-batch writes its output
once, to a folder named by the batch (epoch) id; a batch replayed after a
restart finds its committed output and writes nothing, so the checkpointed
stream plus these folders give exactly-once results without overwriting
anything. What earlier batches wrote is read back to keep state (known
hashes, stored paths, seen contents) across batches.
"""
