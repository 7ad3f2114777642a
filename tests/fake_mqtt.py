"""A stand-in MQTT client for tests: it delivers a fixed list of made-up
payloads as soon as it subscribes."""

MESSAGES = [
    '{"name":"cpu_idle","score":70,"time":1772438400000,"tags":{"host":"h1"}}',
    "close",
    '{"name":"cpu_user","score":20,"time":1772438400001}',
]


class _Handle:
    def stop(self):
        pass


def client(client_id, broker_url, topic, on_message):
    assert client_id.startswith("probe") and len(client_id) <= len("probe") + 4
    for m in MESSAGES:
        on_message(m)
    return _Handle()
