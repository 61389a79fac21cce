"""DataFrame transformations, chained together by the jobs in ``plans``."""
