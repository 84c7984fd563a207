"""Configuration options that affect job results."""

from dataclasses import dataclass, field, fields


def _correction_flag(help_text: str):
    return field(default=False, metadata={"help": help_text})


@dataclass(frozen=True)
class Rules:
    """Opt-in corrections to the existing record definitions.

    All are off by default, so that new records stay comparable with those already published.
    """

    read_magnitude: bool = _correction_flag(
        "parse the sentiment magnitude; without it sentiment is 0"
    )
    read_webhook_text: bool = _correction_flag(
        "take a webhook request's message from its query text"
    )
    skip_webhook_turns: bool = _correction_flag(
        "leave webhook requests out of the conversation depth"
    )
    fallback_anywhere: bool = _correction_flag(
        "also count intents that start with 'Fallback'"
    )
    no_trigger_wrap: bool = _correction_flag(
        "never flag the last line for a fallback on the first"
    )
    order_by_instant: bool = _correction_flag(
        "order rows by time rather than by timestamp text"
    )


CORRECTED = Rules(**{option.name: True for option in fields(Rules)})


@dataclass(frozen=True)
class Timing:
    """Session gap and late-data settings for the streaming jobs.

    A conversation ends after `gap_seconds` of inactivity. A message is late if it is published more
    than `lateness_seconds` after its event time. Out-of-order messages are tolerated up to
    `disorder_seconds` behind the latest publish time; increase this if some partitions lag behind
    others. Messages that arrive after their window has expired are dead-lettered. With
    `cap_at_publish_time`, an entry's event time is capped at its publish time.
    """

    gap_seconds: int = 900
    lateness_seconds: int = 300
    disorder_seconds: int = 1
    cap_at_publish_time: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.gap_seconds, self.disorder_seconds) < 1
            or self.lateness_seconds < 0
        ):
            raise ValueError(
                "gap and disorder must be positive, and lateness must not be negative"
            )
