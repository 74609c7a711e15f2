"""The kinds of community event that count towards engagement."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EventKind:
    """A type of member action.

    ``weight_key`` is its key in tenant settings. If ``table`` is set, each row whose code column
    matches one of ``codes`` produces an event. If ``codes`` is empty, every row does.
    """

    weight_key: str
    name: str
    default_weight: int
    table: str | None = None
    codes: tuple[str, ...] = ()


# Setting key, display name, default weight, and the source table and codes of each kind.
# Kinds are encoded by index in shuffles and persisted state, so only append new kinds at the end.
EVENT_KINDS = (
    EventKind("like", "Like", 1, "member_likes", ("POST",)),
    EventKind("comment", "Comment", 5, "member_comments", ("POST",)),
    EventKind("share", "Share", 6, "push_outs", ("POST",)),
    EventKind("profile_completion", "Complete profile", 4),
    EventKind("contest_like", "Contest Like", 4, "member_likes", ("CONTEST",)),
    EventKind("contest_comment", "Contest Comments", 5),
    EventKind(
        "email_click",
        "Email click",
        4,
        "profile_activities",
        ("MESSAGE_CLICKED", "MESSAGE_READ"),
    ),
    EventKind(
        "scratch_card",
        "Scratch a card",
        5,
        "profile_activities",
        ("SCRATCH_CARD_OPENED",),
    ),
    EventKind("creator_post", "Creator post", 6, "post_assets"),
    EventKind("poll", "Poll", 6, "member_posts", ("POLL",)),
    EventKind("survey", "Survey", 7, "member_posts", ("SURVEY",)),
    EventKind("quiz", "Quiz", 7, "member_posts", ("QUIZ",)),
    EventKind(
        "contest_participation",
        "Contest participation",
        7,
        "member_posts",
        ("CONTEST",),
    ),
    EventKind("refer_a_friend", "Refer a friend", 9),
    EventKind(
        "redeem_discount",
        "Redeem discount",
        9,
        "profile_activities",
        ("VOUCHER_PURCHASED",),
    ),
    EventKind(
        "purchase_recommendation",
        "Purchase from recommendation",
        10,
        "profile_activities",
        ("SHOPIFY_DISCOUNT_PURCHASED",),
    ),
    EventKind("ugc", "UGC", 9, "member_posts", ("POST",)),
    EventKind(
        "redeem_loyalty",
        "Redeem loyalty points",
        8,
        "wallet_transactions",
        ("SUCCESS",),
    ),
)

KIND_INDEX_BY_KEY = {kind.weight_key: index for index, kind in enumerate(EVENT_KINDS)}

# Maps each member action table to the column that identifies the action type.
CODE_COLUMNS = {
    "member_likes": "external_type",
    "member_comments": "external_type",
    "push_outs": "external_type",
    "profile_activities": "type",
    "member_posts": "post_type",
    "post_assets": None,
    "wallet_transactions": "state",
}

ACTION_TABLES = tuple(CODE_COLUMNS)
