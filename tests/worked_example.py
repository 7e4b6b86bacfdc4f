"""A small synthetic dataset with manually calculated expected reports for the run date 2024-03-10.

The seven-day window starts on 03-03, the eight-day window on 03-02 and the lookback window on 02-09.
"""

from tests.samples import action, message

FEED_ROWS = [
    action(1, 10, "view", "02-08 23:59:59"),  # just outside the lookback window
    action(
        2, 10, "view", "02-09 00:00:00", "iOS", "ads"
    ),  # just inside the lookback, so user 2 is not new in March
    action(3, 10, "view", "03-01 23:59:59", "Android", "ads"),
    action(
        1, 10, "view", "03-02 00:00:00"
    ),  # previous event is outside the lookback, so counted as new again
    action(2, 10, "like", "03-02 09:00:00", "iOS", "ads"),
    action(
        2, 11, "like", "03-04 10:00:00", "iOS", "ads"
    ),  # a day without views or new users
    action(4, 11, "view", "03-05 10:00:00"),  # a day without messages
    action(2, 11, "share", "03-06 10:00:00", "iOS", "ads"),
    action(5, 12, "view", "03-08 08:00:00", "Android", "ads"),
    action(
        5, 12, "view", "03-08 08:00:00", "Android", "ads"
    ),  # duplicate rows are counted
    action(5, 12, "like", "03-08 08:01:00", "Android", "ads"),
    action(1, 12, "view", "03-09 07:00:00"),
    action(1, 13, "view", "03-09 08:00:00", "iOS"),  # a second OS on the same day
    action(
        5, 13, "like", "03-09 09:00:00"
    ),  # a second acquisition source, so counted as new again
    action(
        6, 14, "share", "03-09 10:00:00", "Web", "referral"
    ),  # counted in the totals but not in any segment
    action(3, 13, "view", "03-09 23:59:59", "Android", "ads"),
    action(9, 15, "view", "03-10 00:00:00", "iOS", "ads"),  # the run date is excluded
]

MESSAGE_ROWS = [
    message(2, 1, "03-02 10:00", "iOS", "ads"),
    message(2, 1, "03-04 11:00", "iOS", "ads"),
    message(7, 1, "03-07 12:00", "iOS"),  # a day without feed rows
    message(7, 1, "03-08 12:00", "iOS"),
    message(2, 1, "03-08 13:00", "iOS", "ads"),
    message(5, 1, "03-08 14:00", "Android", "ads"),
    message(
        8, 1, "03-09 12:00", "iOS", "ads"
    ),  # a new user with only messenger activity
    message(8, 1, "03-09 12:05", "Android", "ads"),
    message(
        None, 1, "03-09 13:00", "iOS", "ads"
    ),  # null user_id, so excluded from user and message counts
    message(1, 2, "03-09 14:00"),
]

EXPECTED_FEED_REPORT = """\
Feed report for 2024-03-09
Views: 3
Likes: 1
DAU: 4
CTR: 33.33%"""

EXPECTED_APP_REPORT = """\
App report for 2024-03-09
DAU: 5 (+66.67% day over day, +150.00% week over week)
Android users: 4
iOS users: 2
New users: 3
New from ads: 1
New organic: 1

Feed
Views: 3
Likes: 1
DAU: 4 (+300.00% day over day, +100.00% week over week)
CTR: 33.33%
Posts: 3

Messenger
DAU: 2 (-33.33% day over day, +100.00% week over week)
Messages: 3"""
