"""Business rules shared by all jobs."""

from datetime import timedelta

GOLD = "XAU"
SILVER = "XAG"
# Gold, silver, platinum and palladium: the default when a poll does not specify its metals.
MAIN_METALS = ("XAU", "XAG", "XPT", "XPD")

POLL_INTERVAL = timedelta(minutes=5)
RUN_INTERVAL = timedelta(minutes=30)
SESSION_DURATION = timedelta(hours=6)
FRESHNESS_THRESHOLD = timedelta(minutes=30)
ALLOWED_LATENESS = timedelta(minutes=10)

# Percent change above which a move counts as a spike, or as a trend when measured over a session.
SPIKE_PCT = 0.3
# Percent change above which a price is treated as an outlier and excluded from statistics.
IMPLAUSIBLE_PCT = 5.0

EMBEDDING_SIZE = 32
RETRIEVAL_TOP_K = 15

QUESTIONS_PER_RUN = 5
# Keywords that identify each question regardless of its wording, in question order.
TOPICS = ("spike", "momentum", "decoupled", "ratio", "trend")
# Fallback for datasets that do not define their own questions.
DEFAULT_QUESTIONS = {
    1: "Did any price spike by more than 0.3%, and did one metal move alone or several together?",
    2: "From the first half of the session to the second, is XAU momentum accelerating or cooling?",
    3: "Has any metal decoupled from the others, and does that make the market Risk-On or Risk-Off?",
    4: "Where is the XAU/XAG ratio heading, and how strong does that make silver?",
    5: "From its first and last price, is each metal's trend UP, DOWN or SIDEWAYS?",
}
NO_ANSWER = "N/A"
