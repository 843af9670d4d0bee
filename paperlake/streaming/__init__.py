"""Structured Streaming jobs.

Each job reads a folder of Parquet files as a stream and applies every micro-batch with
``foreachBatch`` to tables on shared storage. A batch writes only into folders named by its
batch id, overwriting them, and the new state becomes visible when the batch's folder is
complete; a batch replayed after a restart therefore rewrites the same folder with the same
content, and the stream's checkpoint makes a restart continue with the next files.
"""
