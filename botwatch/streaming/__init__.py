"""Structured Streaming jobs: the bot detector over the partner topic or a
folder of log files, live traffic counts, the file-folder reader and the
store-until-detection job."""
