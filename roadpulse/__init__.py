"""roadpulse: road-speed readings on Spark, from API answers to window features and a delay model.

Start with ``roadpulse.jobs`` for ready-to-run jobs over a folder of landed
tables, or compose the DataFrame functions in ``roadpulse.plans``,
``roadpulse.streaming`` and ``roadpulse.models`` in a pipeline of your own.
"""
