"""Declared schemas of the source tables, keyed by logical table name.

A job reads only the columns it needs, so a warehouse without tenant IDs or load timestamps can still
run every job that does not use them.
"""

# Keys are only used in comparisons, so they may be integers or strings.
KEY = "key"
TIME = "timestamp_ntz"


def _build_community_schema(**extra_columns: str) -> dict[str, str]:
    return {
        "id": KEY,
        "profile_id": KEY,
        **extra_columns,
        "created_at": TIME,
        "loaded_at": TIME,
    }


SCHEMAS: dict[str, dict[str, str]] = {
    "shop_orders": {
        "id": KEY,
        "profile_id": KEY,
        "tenant_id": "string",
        "processed_at": "string",
        "current_total_price": "string",
        "note": "string",
        "loaded_at": TIME,
    },
    "member_profiles": {
        "id": KEY,
        "tenant_id": "string",
        "name": "string",
        "email": "string",
        "photo_asset_id": KEY,
        "tenant_admin": "boolean",
        "created_at": TIME,
        "last_updated_at": TIME,
        "referred_profile_id": KEY,
    },
    "member_likes": _build_community_schema(external_type="string", external_id=KEY),
    "member_comments": _build_community_schema(
        external_type="string", external_id=KEY, body="string"
    ),
    "push_outs": _build_community_schema(external_type="string", external_id=KEY),
    "profile_activities": _build_community_schema(type="string"),
    "member_posts": _build_community_schema(post_type="string"),
    "post_assets": _build_community_schema(post_id=KEY),
    "wallet_transactions": _build_community_schema(state="string", points="bigint"),
    "contest_entries": _build_community_schema(),
    "stored_segments": {
        "profile_id": KEY,
        "last_purchase_date": TIME,
        "frequency": "bigint",
        "total_revenue": "double",
        "recency": "bigint",
        "audience_type": "string",
        "macro_segment": "string",
        "crm_note": "string",
    },
    "tenant_configs": {"tenant_id": "string", "payload": "string"},
}
