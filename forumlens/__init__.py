"""forumlens: Spark-native analytics for question-and-answer site exports.

The package turns raw exports of a programming Q&A site (users, questions,
answers, votes, comments and labelled posts) into reports: user rankings,
accepted-answer rates, spam links, tag frequencies, text features and a
tag classifier.  Every job is a function from DataFrames to a DataFrame, so
Catalyst plans the whole query, pushes filters into the scans and picks the
join and aggregation strategy.

Layout:

* ``sources``    readers and writers: delimited text, CSV, the site catalog,
                 stream sources and the tables that streams add to.
* ``functions``  column expressions: HTML to text, tokens, parent ids, keyed
                 splits, percentages.
* ``operators``  the analyses themselves: rankings, profiles, acceptance,
                 spam, tags, votes, validation, activity, text features and
                 approximate counts.
* ``plans``      multi-step jobs: the tag classifier and the nightly reports.
* ``streaming``  the same analyses kept current over arriving rows.
"""

__version__ = "0.1.0"
