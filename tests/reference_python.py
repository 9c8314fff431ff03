"""Plain-Python versions of the feed rules, used to check the Spark jobs."""

import json
import re

TERMS = ("covid", "vaccine", "pcr")


class _Reject(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def parse_object(value):
    try:
        obj = json.loads(value, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except (ValueError, _Reject, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


_MISSING = object()


def _get(obj, path):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _MISSING
        cur = cur[part]
    return cur


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reason(value):
    obj = parse_object(value)
    if obj is None:
        return "malformed_json"
    checks = [
        ("id_str", lambda v: isinstance(v, str)),
        ("text", lambda v: isinstance(v, str)),
        ("in_reply_to_status_id", lambda v: v is None or _is_number(v)),
        ("entities.hashtags", lambda v: isinstance(v, list)),
        ("user.screen_name", lambda v: isinstance(v, str)),
        ("timestamp_ms", lambda v: isinstance(v, str)),
        ("lang", lambda v: isinstance(v, str)),
    ]
    for path, ok in checks:
        v = _get(obj, path)
        if v is _MISSING or not ok(v):
            return path
    return None


def flatten(value):
    obj = parse_object(value)
    text = obj["text"]
    reply = obj["in_reply_to_status_id"]
    tags = [e.get("text") if isinstance(e, dict) else None for e in obj["entities"]["hashtags"]]
    return {
        "id": obj["id_str"],
        "text": text,
        "retweet": text.startswith("RT @"),
        "inReplyToStatusId": None if reply is None else str(reply),
        "hashTags": tags,
        "username": obj["user"]["screen_name"],
        "timeStamp": obj["timestamp_ms"],
        "lang": obj["lang"],
    }


def mentions(text, term):
    return re.search(r"(?<![^\W])" + re.escape(term) + r"(?![^\W])", text.lower()) is not None


def tracked(text, terms=TERMS):
    return any(mentions(text, t) for t in terms)
