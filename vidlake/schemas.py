"""Declared schemas of the warehouse tables, landed inputs and API bodies.

Response bodies are parsed with minimal schemas that hold only the fields a
job reads, so JSON parsing does no work for the rest of the document.
Search results carry ``items[].id`` as an object and detail results as a
string, so the two kinds have separate item schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields.items()])


# Warehouse tables, in their declared column order.
CHANNEL_DETAILS = struct(channelid=S, channelname=S, subscribercount=L, videocount=L)
VIDEO_DETAILS = struct(channelid=S, videoid=S, title=S, publishdate=TS, viewcount=L)
POPULAR_VIDEO_DETAILS = struct(channelid=S, videoid=S, title=S, viewcount=L, publishdate=TS)

WAREHOUSE_TABLES = {
    "channel_details": CHANNEL_DETAILS,
    "video_details": VIDEO_DETAILS,
    "popular_video_details": POPULAR_VIDEO_DETAILS,
}

# Records that a strict load refused, one row per bad field.
QUARANTINE = struct(file_id=L, record=L, column_name=S, value=S, problem=S)
CHECKED_TABLES = WAREHOUSE_TABLES | {"quarantine": QUARANTINE}

# Every count that a response reported, and the versions of each count over time.
COUNT_OBSERVATIONS = struct(metric=S, id=S, value=L, fetched_at=TS, seq=L, response_id=L, pos=L)
COUNT_HISTORY = struct(metric=S, id=S, version=L, value=L, valid_from=TS, valid_to=TS, observations=L)
HISTORY_TABLES = {"count_observations": COUNT_OBSERVATIONS, "count_history": COUNT_HISTORY}

VIDEO_COLUMNS = ["channelid", "videoid", "title", "publishdate", "viewcount"]

# Landed inputs.
RESPONSES = struct(response_id=L, endpoint=S, request_key=S, page_token=S, seq=L,
                   fetched_at=TS, http_status=T.IntegerType(), body=S)
LANDED_FILES = struct(file_id=L, path=S, dataset=S, written_at=TS, content=S)

# CSV layouts: the header a landed file carries and the table column each
# header field feeds. Header names are matched ignoring case, spaces and
# underscores.
CHANNEL_IDS_HEADER = ["Handle", "Channel ID"]
CHANNEL_DETAILS_HEADER = ["Channel ID", "Channel Name", "Subscriber Count", "Video Count"]
POPULAR_HEADER = ["ChannelID", "VideoID", "Title", "ViewCount", "PublishDate"]

# Field added by the strict JSON reader after each body; see functions.json.
END_MARK = "__vidlake_end__"

_error = struct(message=S, errors=T.ArrayType(struct(reason=S)))

ERROR_BODY = struct(error=_error)

# The other bodies hold ``error`` as text: whatever it is, its presence makes a response bad.

CHANNEL_SEARCH_BODY = struct(
    error=S,
    items=T.ArrayType(struct(id=struct(channelId=S))),
)

CHANNELS_BODY = struct(
    error=S,
    items=T.ArrayType(struct(
        id=S,
        snippet=struct(title=S),
        statistics=struct(subscriberCount=S, videoCount=S),
    )),
)

PAGING_BODY = struct(error=S, nextPageToken=S)

# Items of any endpoint; an id that is an object is kept as its JSON text.
ANSWERED_BODY = struct(error=S, items=T.ArrayType(struct(id=S)))

SEARCH_BODY = struct(
    error=S,
    nextPageToken=S,
    items=T.ArrayType(struct(
        id=struct(videoId=S),
        snippet=struct(title=S, publishedAt=S),
    )),
)

STATS_BODY = struct(
    error=S,
    items=T.ArrayType(struct(
        id=S,
        snippet=struct(publishedAt=S),
        statistics=struct(viewCount=S),
    )),
)

# The declared read schema of landed batched detail documents.
STATS_DOCUMENT = struct(items=T.ArrayType(struct(
    id=S,
    snippet=struct(publishedAt=S),
    statistics=struct(viewCount=S),
)))
