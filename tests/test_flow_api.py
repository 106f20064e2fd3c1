"""Polling a table of points through an injected transport; the answers are made up for the test."""

from __future__ import annotations

import io
from roadpulse.sources import flow_api

# A made-up key; it must not show up in any output.
KEY = "test-key-not-real"
URL = "https://flow.example.invalid/segment"
GOOD = '{"flowSegmentData":{"currentSpeed":41,"freeFlowSpeed":60,"currentTravelTime":90,"freeFlowTravelTime":60,"confidence":0.9,"roadClosure":false,"frc":"FRC3"}}'


def fake_transport(url, params, timeout):
    assert url == URL and params["unit"] == "mph" and params["key"] == KEY
    point = params["point"]
    if point == "down":
        raise TimeoutError(f"timed out calling {url}?key={params['key']}")
    if point == "denied":
        return 403, '{"error":"denied"}'
    return 200, GOOD



def test_connecting_has_its_own_timeout(monkeypatch):
    seen = []

    class Answer:  # a made-up socket that answers without a network
        def setsockopt(self, *_): ...
        def sendall(self, _): ...
        def close(self): ...
        def settimeout(self, seconds):
            seen.append(seconds)

        def makefile(self, *_):
            return io.BytesIO(b"HTTP/1.1 503 Busy\r\nContent-Length: 2\r\n\r\nno")

    def connect(address, timeout, source):
        seen.append(timeout)
        return Answer()

    monkeypatch.setattr("socket.create_connection", connect)
    monkeypatch.setenv("no_proxy", "*")
    assert flow_api.http_transport("http://flow.example.invalid/", {"point": "a"}, 30.0) == (503, "no")
    assert seen == [10.0, 30.0]
