"""A fake boto3 S3 client backed by an in-memory bucket."""

import io
from bisect import bisect_right
from datetime import datetime, timezone
from itertools import batched
from types import SimpleNamespace

from pyspark import TaskContext

LAST_MODIFIED = datetime(2025, 3, 1, 12, 30, 5)


def make_client_factory(objects, request_log, keys_per_response=20):
    """Return a factory for fake S3 clients. ``objects`` maps each key to its content or to an error code.

    Each listing response appends a line with the task attempt ID and key count to the file ``request_log``. Classes
    are defined locally so that they are pickled by value when sent to executors.
    """
    keys = sorted(objects)
    last_modified = LAST_MODIFIED.replace(tzinfo=timezone.utc)

    class ClientError(Exception):
        def __init__(self, code):
            self.response = {"Error": {"Code": code}}

    def paginate(Bucket, Prefix, Delimiter, StartAfter):
        assert Bucket == "archive"
        matching_keys = (
            key
            for key in keys[bisect_right(keys, StartAfter) :]
            if key.startswith(Prefix)
        )
        for page in batched(matching_keys, keys_per_response):
            with open(request_log, "a") as log:
                print(TaskContext.get().taskAttemptId(), len(page), file=log)
            top_level_keys = [
                key for key in page if Delimiter not in key.removeprefix(Prefix)
            ]
            entries = [
                {"Key": key, "LastModified": last_modified, "Size": len(objects[key])}
                for key in top_level_keys
            ]
            yield {"Contents": entries} if entries else {}

    def get_object(Bucket, Key):
        if isinstance(objects[Key], str):
            raise ClientError(objects[Key])
        return {"Body": io.BytesIO(objects[Key])}

    return lambda: SimpleNamespace(
        get_paginator={"list_objects_v2": SimpleNamespace(paginate=paginate)}.get,
        get_object=get_object,
        exceptions=SimpleNamespace(ClientError=ClientError),
    )
