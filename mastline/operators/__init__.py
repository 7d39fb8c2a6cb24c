"""Fleet-wide DataFrame transformations.

Operators work on *samples*: rows keyed by ``(machine, seq)`` with a ``ts`` and readings that are finite
or null, as returned by every reader in :mod:`mastline.sources`. Each machine's samples are ordered by ``ts``
(nulls last), then ``seq``. A machine with too many rows for one task is split across several partitions; see
:mod:`mastline.operators.parts`.
"""
