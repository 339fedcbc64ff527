"""Structured Streaming jobs: restartable file-fed loads built on the batch functions.

Every job reads its source as a file stream (new files are new input, recorded in the query's
checkpoint), and writes through ``foreachBatch`` into a warehouse with a load id made from the
query id and the batch number. The query id is kept in the checkpoint, so a restarted query
replays an unfinished batch under the same load id, which rewrites the same partitions. No
watermark is set anywhere: late events load under their own minute however late they are.
"""
