"""Default coin catalog and persona panel, used when none is provided."""

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas

# Coin, ticker, exchange trading pair, search terms and subreddits. Both lists are in search order.
DEFAULT_COINS = (
    (
        "bitcoin",
        "BTC",
        "BTCUSDT",
        ["bitcoin", "btc", "$btc", "sats", "satoshis"],
        ["CryptoCurrency", "Bitcoin"],
    ),
    (
        "ethereum",
        "ETH",
        "ETHUSDT",
        ["ethereum", "eth", "$eth", "ether", "gwei"],
        ["CryptoCurrency", "ethereum"],
    ),
    (
        "solana",
        "SOL",
        "SOLUSDT",
        ["solana", "sol", "$sol", "sol szn"],
        ["CryptoCurrency", "solana"],
    ),
)

# Default persona panel. Keys are used in output column names; values are LLM system prompts.
PERSONA_PROMPTS = {
    "diamond_hands_maximalist": "Answer as an owner who will hold for decades. Only grave news worries you.",
    "doomer_bear": "Answer as someone sure that a collapse is near. Only plain good news cheers you.",
    "quant_analyst": "Answer from checkable figures alone. Where there are none, say neutral.",
    "degen_gambler": "Answer as a bettor who cares only where the price goes in the next few hours.",
    "institutional_skeptic": "Answer as a fund's risk officer, moved by audits and customers, not by buzz.",
    "newbie_retail": "Answer as a first-month buyer who believes the headline and copies the crowd.",
    "conspiracy_theorist": "Answer as someone who suspects that big holders stage every move.",
    "influencer_hype": "Answer as a channel host who needs an exciting reason for viewers to buy.",
    "regulatory_hawk": "Answer as a compliance lawyer to whom any brush with the law is bad news.",
    "contrarian": "Answer as a trader who bets against the prevailing mood unless the facts forbid it.",
}
PERSONA_KEYS = tuple(PERSONA_PROMPTS)
# Task instruction for the LLM, appended to each persona prompt.
JUDGE_INSTRUCTION = (
    "You will be shown a forum post about a coin. From that viewpoint, decide whether it is positive, negative or "
    "neutral for the coin. Give exactly one of those three words, in lower case, and your reason in one sentence."
)


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the default coins as a DataFrame with the ``coins`` table schema."""
    return spark.createDataFrame(list(DEFAULT_COINS), schemas.COINS)
