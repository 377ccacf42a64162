"""Incremental jobs built on Structured Streaming.

Each job processes all available input and then stops. Its checkpoint, model and tables are stored
in ``work_dir``. Rerunning with the same ``work_dir`` resumes without losing or duplicating input;
omitting it starts from scratch in a new folder.

No job sets a watermark, since rows must be processed and deduplicated however late they arrive.
"""
