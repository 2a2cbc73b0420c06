"""DataFrame transformations.

Data may be heavily skewed by chart, value or key, so no operator processes an entire group in a
single task. :mod:`~tilegrid.operators.ordering` and :mod:`~tilegrid.operators.joins` provide the
skew-handling primitives that the other operators build on.
"""
