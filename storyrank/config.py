"""Defaults shared by the batch jobs and the streaming jobs."""

from __future__ import annotations

# Headline feeds, in the order stories are merged; each carries a seed score.
FEEDS = ("inshorts", "newsapi", "websearch")
POST_SOURCE = "twitter"
SEED_SCORE = 1000

# Strict cosine thresholds as exact fractions p/q: a pair matches when
# q*q*dot*dot > p*p*|a|*|b|, so an exact tie never matches.
HEADLINE_THRESHOLD = (3, 10)
POST_THRESHOLD = (1, 4)

# Consolidated rows kept per headline batch.
BATCH_CAP = 350

# Micro-batching of the two topics.
HEADLINE_TRIGGER_SECONDS = 10
HEADLINE_MAX_PER_BATCH = 500
POST_TRIGGER_SECONDS = 2

# Delimiter that joins several headlines into one message text.
SEGMENT_DELIMITER = "t_end"

# The twelve category pages of the card feed.
CARD_CATEGORIES = (
    "national", "business", "sports", "world", "politics", "technology",
    "startup", "entertainment", "miscellaneous", "hatke", "science", "automobile",
)

# Posts kept per trend search, newest first, and their language.
POSTS_PER_TREND = 4
POST_LANG = "en"

# Stop words removed between two spaces, applied one entry at a time in this
# order (125 entries; "her" is listed twice).  The order matters when a run of
# stop words repeats a word, so it is kept exactly as the matching rules define it.
STOP_WORDS = (
    "ourselves", "her", "between", "yourself", "but", "again", "there", "about", "once",
    "during", "out", "very", "having", "with", "they", "own", "an", "be", "some", "for",
    "do", "its", "yours", "such", "into", "of", "most", "itself", "other", "off", "is",
    "am", "or", "who", "as", "from", "him", "each", "the", "themselves", "until", "below",
    "are", "we", "these", "your", "his", "through", "don", "nor", "me", "were", "her",
    "more", "himself", "this", "down", "should", "our", "their", "while", "above", "both",
    "up", "to", "ours", "had", "she", "all", "no", "when", "at", "any", "before", "them",
    "same", "and", "been", "have", "in", "will", "on", "does", "yourselves", "then", "that",
    "because", "what", "over", "why", "so", "can", "did", "not", "now", "under", "he",
    "you", "herself", "has", "just", "where", "too", "only", "myself", "which", "those",
    "i", "after", "few", "whom", "being", "if", "theirs", "my", "against", "a", "by",
    "doing", "it", "how", "further", "was", "here", "than",
)

# Re-sent posts within this many hours of the last kept copy count once.
POST_DEDUP_HOURS = 24
