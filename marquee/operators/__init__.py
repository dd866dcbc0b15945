"""DataFrame-in, DataFrame-out operators of the movie and sensor domains.

* ``catalog``: catalog normalization and catalog-only questions.
* ``ratings``: rating validation, current ratings, merges, load reports.
* ``tags``: tag rows and their quarantine.
* ``activity``: joins and per-user, per-movie and per-genre aggregates.
* ``rankings``: top users and movies, rated-best lists, samples, global ranks.
* ``recommend``: answers, ALS training, scoring, exact top-k lists.
* ``sensors``: payload parsing, quarantine, exact means, time UUIDs.
"""
