"""Labelled lines that teach the tagger. All names and numbers are made up; ``{kind:...}`` marks personal data."""

EXAMPLES = """
write to {email:anna@example.com} for details
mail {email:j.doe@mail7.example.org}, thanks
sent by {email:34@mail2.example.com} on monday
contact {email:root@localhost} at night
ask {email:ops@intranet} or the desk
from {email:first.last+news@sub.example.net} to all
host {ip:192.168.0.12} is down
ping {ip:10.0.0.1} twice
server {ip:97.51.17.173} answered late
route via {ip:2001:db8::1} now
at {ip:fe80::1ff:fe23:4567:890a} in the lab
login from {ip:8.8.4.4}, then nothing
card {card:4111111111111111} was used
paid with {card:378282246310005} today
number {card:5555555555554444} expired
charge {card:371449635398431} again
the order 4736962573099582 was sent
tracking 2390409500648960 arrived
serial 1234567890123456 is void
call {phone:+1 (017) 555-0113} after nine
phone {phone:+44 20 7946 0958} please
ring {phone:(555) 010-2030} at noon
call {phone:555-010-2030} or come by
tel {phone:(212) 555-0199} today
dial {phone:202-555-0143} for help
fax {phone:+49 30 901820} is off
on 2024-01-05 we met
due 05.01.2024 at the latest
from 10:30 to 11:45 each day
version 1.2.3 is out
release 10.4 fixed 12 faults
it cost 1,200.50 in 2023
pages 12-15 and 20-24
about 300 people came
room 42 on floor 3
ticket 100234 was closed
section 4.2.1 of part 7
score 3-1 after 90 minutes
see @home and @work
a+b equals c+d here
2 + 2 is 4
the c++ code has 5000 lines
order no 55120 of 2022
at 50% of 1000 units
build 20240105 passed
ratio 16:9 or 4:3
code A-1234-B is old
part X200 fits Y300
flight LH1234 leaves at 7
license under CC BY-NC 4.0
version 2.0, january 2004
under version 3 of it
peer {ip:fe80::1} is silent
gateway {ip:2001:db8:0:1::5} came back
bound to {ip:::1} only
address {ip:fd00:12:34::9} was blocked
from {ip:2001:db8:85a3:0:0:8a2e:370:7334} at noon
request by {ip:2001:db8:1:2:3:4:5:6} failed
node {ip:fd12:3456:789a::1} joined
at 10:30:45 the line broke
on 2024-03-01 09:15:00 it began
started 23:59:59 and ended 00:00:01
lap times 1:02:33 and 1:03:10
backup at 04:00:00 each night
device 00:1a:2b:3c:4d:5e was seen
adapter a4:5e:60:c2:11:09 is new
call std::vector2 from main
use base64::encode here
see chapter 3::2 of it
verse 3:16 and 4:1
call {phone:07700 900123} at noon
ring {phone:07700 900456}, please
mobile {phone:07911 555012} is off
office {phone:020 7946 0018} closes early
tel {phone:0161 496 0771} or write
phone {phone:030 23125 014} in berlin
call {phone:01 99 00 12 34} in paris
contact {phone:555 010 4477} today
hotline {phone:1-800-555-0199} is free
reach us on {phone:(0117) 496 0123} daily
text {phone:202.555.0186} back
mobile: {phone:0491 570 156}
over 12 000 000 people live there
some 45 000 units of 1 200 parts
in 2019 2020 and 2021 sales fell
scores of 120 340 and 560 points
between 1914 and 1918 it rose
isbn 978-3-16-148410-0 is sold out
isbn 0-306-40615-2 was reprinted
invoice 2023-00417 is open
case 12-3456-78 was heard
model 555-B costs 1200
zip 90210 or 10001-2345
numbers 3 14 15 92 65 follow
weights 10.5 11.2 and 12.9 kg
version 10.0.19045 was installed
python 3.13.1 and numpy 2.3.5
account 1002003004005 was merged
parcel 00340434161094015902 is late
user {email:maria@localhost} wrote
to {email:build@ci-runner} and others
mail {email:o'neil@example.org} first
cc {email:tom@db01}, urgent
follow @user2024 for news
tagged @team1 and @team2
price is 5@10 or 3@7
paid by {card:4222222222222} in may
visa {card:4012888888881} was refused
card {card:30569309025904} is valid
amex {card:371449635398431}, no limit
code 1234567890123 was printed
ean 4006381333931 on the box
commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 broke it
digest d41d8cd98f00b204e9800998ecf8427e is that of nothing
blob 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 is stale
secret = "31f0998e4d7720b6a5c41e8893027fd6b2a96c05" in a file
at revision 7c4a8d09ca3762af we stopped
key = "5baa61e4c9b93f3f0682250b6cf8331b7ee68fd8" was found
"""
