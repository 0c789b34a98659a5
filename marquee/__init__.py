"""marquee: a Spark warehouse for film catalogue and cinema-listing data.

It turns landed JSON responses of a movie API into keyed Parquet tables, checks
them against their declared constraints, keeps a rerunnable daily history of
what is playing in each tracked country, loads details and credits only for new
titles, refreshes genres and reviews, rolls the history up by month, and
answers questions about listings, directors, genres, reviewers, production
countries and popularity — all with built-in DataFrame operations.
"""

__version__ = "0.1.0"
