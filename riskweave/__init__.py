"""Spark jobs that join exercise risk scores with customer records from a store's change feed.

Terminology used throughout the package:

message
    A row of a topic, identified by ``partition_id`` and ``msg_offset``. ``msg_ts`` is the producer timestamp.
event
    Any message on the risk topic, whether or not its ``customer``, ``score`` and ``riskDate`` are valid.
reading
    A valid event: one with a customer, a finite score and a date.
change
    A message on the store topic that lists sorted-set entries.
record
    The customer in the first entry of a change, if at least one of its four fields is populated.
log order
    Ascending ``msg_ts``, then ``partition_id``, then ``msg_offset``.
"""
