"""The labelled table that the personal-data tagger learns from.

Personal data stands in braces after its kind.  All of it is made up.
"""

EXAMPLES = """
write to {email:ann.lee@example.com} before noon
contact {email:bob_77@mail.example.org} or call {phone:+1 (555) 010-0199} today
{email:info@example.net}, {email:sales+eu@shop.example.com} and the front desk
send it to {email:m.ruiz@example} please
my mail is {email:kim.99@host-3.example.com}.
reach us at {phone:+44 20 7946 0018} on weekdays
tel {phone:+49 30 901820} or fax {phone:+49 30 901821}
call {phone:(555) 010-0123} after six
call {phone:(312) 555-0147} or {phone:(312) 555-0148}
phone {phone:555-010-0177}, ask for Dana
mobile: {phone:312-555-0162}
llame al {phone:+34 912 345 678} por favor
appelez le {phone:+33 1 23 45 67 89} demain
bitte {phone:+49 (171) 555-2301} anrufen
ring {phone:+1 (212) 555-0100} and then {phone:+1 (212) 555-0101}
the server at {ip:192.0.2.17} is down
packets from {ip:198.51.100.4} to {ip:203.0.113.250} were lost
{ip:10.0.0.1} and {ip:172.16.254.3} answered
host {ip:203.0.113.9}, port open
pay with {card:4111111111111111} today
card {card:5500005555555559} expires soon
tarjeta {card:4012888888881881} de ella
carte {card:4222222222222220} pour elle
number {card:4111 1111 1111 1111} on file
card no. {card:5555-5555-5555-4444}, valid
he owes 4111111111111112 units of it
order 7841447338341023 was shipped
reference 9597024294303453 is closed
item 1234567890123456 in stock
the sum of 1234567890123 and 99
room 12 on floor 3 of 40
in 2019 and 2020 we sold 1500 units
on 2021-04-13 at 10:30 we met
version 2.10.3 of the tool
version 10.4.300.999 of the driver
section 3.2.1 and table 4.5
between 555 and 777 people came
from 100 to 200 to 300 men
page 555-560 of volume 12
it costs 1,250.00 or 3.50 each
the ratio 16:9 and 4:3
follow @anna and @bob there
price @ 5 per unit
token = "a5da8e9b33fb57beea5cace8e768dbb6a7b2fce6" is set
id 0f8fad5b-d9cb-469f-a165-70867728950e was used
sha1 9242a750274262d69ad6a86100194ed53da5a0ef of it
call 911 or 112 for help
isbn 978-3-16-148410-0 in print
born 12/05/1980 in a town
(42) items and (300) more
add +1 or +20 to the score
1 2 3 4 5 6 7 8 9 10
rows 100-200 and 300-400 differ
x1 y2 z3 a4b5 c6
""".strip().splitlines()
